"""Personal data in whole texts: strict forms first, then what stands where they stand.

E-mail addresses, IP addresses, card and phone numbers of a valid form are the seeds.  The
two words before a mention are its pattern.  Patterns and the values they introduce make a
graph; rounds over it score a pattern by the values it introduces and a value by its
patterns.  A pattern that almost always introduces one kind of data then marks other values
behind it, such as a card number with a typing error or an address without a domain.

Everything is a SQL expression: positions come from splitting a text at its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.texts import documents
from pitwall.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: A pattern marks unseen values if its score is at least this.
TRUSTED_AT = 0.8
#: Values of unknown kind that count beside those a pattern introduces; rare patterns score low.
DOUBT = 2.0
ROUNDS = 3
#: Matches are listed in blocks of this many.
BLOCK = 64
#: Words before a mention that are longer count by a digest.
LONG_WORD = 100
#: A text is cut into runs of this many characters before parts of it are replaced.
RUN = 1024

# The forms, written so that a search never reads a run of characters twice.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without one of these has no match of the form.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_MATCH = "struct<start:int,end:int,value:string,words:string>"
_MARK = f"struct<start:int,end:int,value:{_MATCH}>"
_SPAN = "struct<start:int,kind:int,end:int>"
#: Values that might be personal data: groups of digits with six or more in all, which spaces,
#: brackets or hyphens join, words with an @, and other words with a digit, of six characters or more.
_VALUE = (
    r"(?<!\S)(?:"
    # A group does not go on into the next word if that is an e-mail or IP address.
    r"(?:[^\s0-9]*[^\sA-Za-z0-9])?[0-9](?:[()-]*+(?:\x20++(?!\S*@|[0-9]++\.[0-9]++\.[0-9]))?+[()-]*+[0-9]){5,}+\S*(?<![.,;:!?])"
    r"|[^\s@]++@\S*[^\s\p{Punct}]"
    r"|(?=\S{6})[^\s0-9]*+[0-9]\S*+)"
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
        return F.forall(F.split(value, r"\."), lambda p: part(p) & (F.right(p, F.lit(9)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], found: str) -> Column:
    """All that ``step`` finds on its way along ``items``, as one array of type ``found``.

    ``step`` takes the state so far (at first ``start``) and an item, and returns the new state
    and an array of what it found.  A first pass notes the state before each short block, and a
    second lists what is found block by block.  Spark copies an aggregate's state for each item,
    so this keeps the work in step with the number of items.
    """
    nothing = F.array().cast(f"array<{found}>")

    def one(a: Column, item: Column) -> Column:
        state, new = step(a["state"], item)
        return F.struct(state.alias("state"), F.concat(a["some"], new).alias("some"))

    def listed(part: Column, state: Column) -> Column:
        return F.aggregate(part, F.struct(state.alias("state"), nothing.alias("some")), one, lambda a: a["some"])

    def in_blocks(blocks: Column) -> Column:
        after = lambda states, part: F.aggregate(part, F.element_at(states, -1), lambda a, item: step(a, item)[0])
        states = F.aggregate(blocks, F.array(start), lambda a, part: F.concat(a, F.array(after(a, part))))
        return F.flatten(F.zip_with(blocks, F.slice(states, 1, F.size(blocks)), listed))

    def cut(rows: Column) -> Column:
        blocks = F.sequence(F.lit(0), ((F.size(rows) - 1) / BLOCK).cast("int"))
        return F.transform(blocks, lambda i: F.slice(rows, i * BLOCK + 1, BLOCK))

    return _once(_once(items, cut), in_blocks)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _last_words(text: Column) -> Column:
    """The end of a text from its fourth last space on; very long words are replaced by a digest."""
    end = F.substring_index(text, " ", -4)
    digest = lambda word: F.when(F.length(word) > LONG_WORD, F.sha1(word.cast("binary"))).otherwise(word)
    return F.when(F.length(end) > 4 * LONG_WORD, F.array_join(F.transform(F.split(end, " "), digest), " ")).otherwise(end)


def _matches(text: Column, form: str) -> Column:
    """Each match of a form: ``start`` and ``end`` in characters, ``value`` and the ``words`` before it.

    What lies between matches and the matches themselves make up the text, so their lengths
    add up to positions, and the words before a match may lie before earlier ones.
    """
    found, between = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    pieces = F.zip_with(
        found,
        F.slice(between, 1, F.size(found)),
        lambda value, before: F.struct(
            F.lower(value).alias("value"),
            F.length(value).alias("length"),
            F.length(before).alias("gap"),
            _last_words(F.regexp_replace(F.lower(before), r"\s+", " ")).alias("words"),
        ),
    )

    def step(state: Column, piece: Column) -> tuple[Column, Column]:
        start = state["at"] + piece["gap"]
        end = start + piece["length"]
        words = _last_words(F.concat(state["words"], piece["words"]))
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), words.alias("words"))
        return F.struct(end.alias("at"), F.concat(words, piece["value"]).alias("words")), F.array(match)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("words"))
    return F.when(F.size(found) > 0, _walk(pieces, begin, step, _MATCH)).otherwise(F.array().cast(f"array<{_MATCH}>"))


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def _pattern(words: Column) -> Column:
    """The two words before a mention; null if there are fewer."""
    return F.nullif(F.regexp_extract(words, r"(?<!\S)(\S++ \S++) ?$", 1), F.lit(""))


def _apart(values: Column, taken: Column) -> Column:
    """The ``values`` that share no character with a span of ``taken``.

    One walk in the order of the text drops those that begin before an earlier span ends, and
    one against it those that end after a later span has begun.
    """
    marks = F.transform(taken, lambda t: _mark(t["start"], t["end"]))
    ends = F.transform(values, lambda v: _mark(v["start"], v["end"], v))

    def forward(last: Column, m: Column) -> tuple[Column, Column]:
        free = m["value"].isNull() | (m["start"] >= last)
        return F.when(m["value"].isNull(), F.greatest(last, m["end"])).otherwise(last), F.filter(F.array(m), lambda _: free)

    def backward(first: Column, m: Column) -> tuple[Column, Column]:
        free = m["value"].isNotNull() & (m["end"] <= first)
        next_first = F.when(m["value"].isNull(), F.least(first, m["start"])).otherwise(first)
        return next_first, F.filter(F.array(m["value"]), lambda _: free)

    ordered = F.array_sort(F.concat(marks, ends))
    kept = F.reverse(_walk(ordered, F.lit(0), forward, _MARK))
    apart = F.reverse(_walk(kept, F.lit((1 << 31) - 1), backward, _MATCH))
    return F.when((F.size(values) > 0) & (F.size(taken) > 0), apart).otherwise(values)


def _mark(start: Column, end: Column, value: Column | None = None) -> Column:
    value = F.lit(None).cast(_MATCH) if value is None else value
    return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))


def _mentions(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Columns ``carry``, a key for each row, its valid ``base`` mentions and ``other`` values."""
    text = F.coalesce(docs["text"], F.lit(""))
    found = docs.select(
        F.expr("uuid()").alias("__row"),
        *[docs[c] for c in carry],
        *[
            F.when(F.contains(text, F.lit(_HINTS[kind])), _matches(text, form)).alias(f"__{kind}")
            for kind, form in FORMS.items()
        ],
        _matches(text, _VALUE).alias("__value"),
    )

    def typed(kind: str) -> Column:
        valid = F.filter(f"__{kind}", lambda m: _valid(kind, m["value"]))
        return F.transform(
            F.coalesce(valid, F.array().cast(f"array<{_MATCH}>")),
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                m["end"].alias("end"),
                m["value"].alias("value"),
                _pattern(m["words"]).alias("pattern"),
            ),
        )

    found = found.withColumn("__base", F.sort_array(F.concat(*[typed(kind) for kind in KINDS])))
    other = F.transform(
        _apart(F.col("__value"), F.col("__base")),
        lambda v: F.struct(
            v["start"].alias("start"),
            v["end"].alias("end"),
            v["value"].alias("value"),
            _pattern(v["words"]).alias("pattern"),
        ),
    )
    return found.select("__row", *carry, "__base", other.alias("__other"))


def trusted_patterns(graph: DataFrame, rounds: int = ROUNDS, trusted_at: float = TRUSTED_AT) -> DataFrame:
    """``pattern``, ``kind`` and ``score`` of the patterns that almost always introduce one kind.

    ``graph(pattern, value, kind)`` has distinct rows; the kind of a seed is known and that of
    other values null.  Seeds score 1.  Each round scores a pattern by the values it
    introduces against all its values and ``DOUBT`` more, and an unknown value by the mean of
    its patterns, so that patterns which share values support each other.
    """
    seeds = graph.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    size = graph.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
    unknown = graph.where("kind is null").select("pattern", "value")
    score = (F.sum("score") / (F.first("values") + DOUBT)).alias("score")
    patterns = seeds.join(size, "pattern").groupBy("pattern", "kind").agg(score)
    for _ in range(rounds - 1):
        # Patterns far from trust lend nothing, which keeps the graph small from round to round.
        lent = patterns.where(F.col("score") >= trusted_at / 2)
        degree = unknown.groupBy("value").agg(F.count("*").alias("patterns"))
        values = unknown.join(lent, "pattern").groupBy("value", "kind").agg(F.sum("score").alias("score"))
        values = values.join(degree, "value").select("value", "kind", (F.col("score") / F.col("patterns")).alias("score"))
        votes = seeds.unionByName(unknown.join(values, "value").select("pattern", "value", "kind", "score"))
        patterns = materialize(votes.join(size, "pattern").groupBy("pattern", "kind").agg(score), "pii-patterns")
    return patterns.where(F.col("score") >= trusted_at)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of each row of ``docs(doc_id, text)``.

    ``base`` holds the mentions of valid form and ``spans`` also those discovered by their
    patterns, both as sorted arrays of ``start``, ``kind`` (index in ``KINDS``) and ``end`` in
    characters.  Null and empty texts have none; repeated rows each get their own result.
    """
    return _find(docs, ["doc_id"]).select("doc_id", F.col("__base").alias("base"), F.col("__spans").alias("spans"))


def _find(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Columns ``carry`` with the arrays ``__base`` and ``__spans``."""
    found = materialize(_mentions(docs, carry), "pii-mentions")
    known = found.select(F.explode("__base").alias("m")).select("m.pattern", "m.value", "m.kind")
    other = found.select("__row", F.explode("__other").alias("m")).select("__row", "m.*")
    graph = known.unionByName(other.select("pattern", "value", F.lit(None).cast("int").alias("kind")))
    graph = materialize(graph.where("pattern is not null").distinct(), "pii-graph")
    new = (
        other.join(trusted_patterns(graph), "pattern")
        .groupBy("__row")
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("__new"))
    )
    base = F.transform("__base", lambda b: _span(b["start"], b["kind"], b["end"]))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.join(new, "__row", "left").select(
        *carry, base.alias("__base"), F.sort_array(F.concat(base, F.coalesce("__new", none))).alias("__spans")
    )


def _part(runs: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into ``runs``."""
    first = (start / RUN).cast("int")
    touched = F.sequence(first, F.greatest(first, ((end - 1) / RUN).cast("int")))

    def cut(i: Column) -> Column:
        begin = F.greatest(start - i * RUN, F.lit(0))
        return F.substring(F.get(runs, i), begin + 1, F.least(end - i * RUN, F.lit(RUN)) - begin)

    return F.when(end > start, F.array_join(F.transform(touched, cut), "")).otherwise("")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, such as ``[email]``.

    All columns are kept; ``n_chars``, where there is one, follows the new text.  Mentions
    that overlap become one.
    """
    columns = docs.columns
    rows = _find(docs, columns)
    def step(at: Column, s: Column) -> tuple[Column, Column]:
        piece = F.struct(at.alias("from"), F.greatest(at, s["start"]).alias("to"), s["kind"].alias("kind"))
        return F.greatest(at, s["end"]), F.filter(F.array(piece), lambda _: s["end"] > at)

    pieces = _walk(F.col("__spans"), F.lit(0), step, "struct<from:int,to:int,kind:int>")
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def replaced(runs: Column) -> Column:
        kept = F.transform(pieces, lambda p: F.concat(_part(runs, p["from"], p["to"]), F.get(names, p["kind"])))
        return F.concat(F.array_join(kept, ""), _part(runs, F.array_max(F.col("__spans")["end"]), F.length("text")))

    runs = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{RUN}}}"), F.lit(0))
    rows = rows.withColumn("__new", F.when(F.size("__spans") > 0, _once(runs, replaced)))
    rows = rows.withColumn("text", F.coalesce("__new", "text"))
    if "n_chars" in columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*columns)


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: str, kind: int) -> Column:
    # The function takes the span alone: Spark would pass a second parameter the span's index.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of each document: counts by form, a digest of those and all spans."""
    found = find_personal_data(documents(spark, tables))
    counts = [_count("base", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    digest = F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed("spans").alias("spans"))
