"""Personal data against the plain patterns; all data is made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pitwall.llm.personal_data import _VALUE, KINDS, _mentions, document_personal_data, find_personal_data, redact

FORMS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
PIECES = ["a", "me", "@", "x.org", ".", "-", "+", "%", " ", "  ", "é", "\n", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "10.0.0.1", "1.2.3", "999", "0", "7", "+1 (555) 010-2345", "(", ")", "b@c.d+e@f.gh"]


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), k, m.end()) for k, form in enumerate(FORMS) for m in re.finditer(form, text or "")]
    return sorted(s for s in found if passes(s[1], text[s[0] : s[2]]))


def test_forms_match_the_plain_patterns(spark, odd_documents, no_documents):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choices(PIECES, k=draw.randrange(1, 30)))) for i in range(1500)]
    rows += [(-1, "7 " * 20_000 + "a" * 50_000 + "@" + "b-" * 9_000)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in got}
    for i, text in rows:
        assert found[i] == plain(text), text[:200]
    assert find_personal_data(odd_documents).count() == odd_documents.count()
    assert find_personal_data(no_documents).count() == 0


def test_each_document_gets_its_counts_by_kind(spark, tmp_path):
    texts = ["10.0.0.1", "me@x.org you@x.org 10.0.0.1", "+1 (555) 010-2345, 4111 1111 1111 1111, me@x.org", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_personal_data(spark, str(tmp_path)).collect():
        spans = plain(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[1] == k for s in spans) for k in range(len(KINDS))]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_contexts_reveal_values_of_broken_form(spark):
    valid = [n for n in range(4 * 10**15, 4 * 10**15 + 400) if passes(2, str(n))]
    rows = [(i, f"note {i} my card {n} end") for i, n in enumerate(valid)]
    rows += [(900, "so my card 4111x1111 end"), (901, "about the year 2024abcd end")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900]["base"] == [] and [tuple(s) for s in got[900]["spans"]] == [(11, KINDS.index("card"), 20)]
    assert got[901]["spans"] == []


def test_contexts_reveal_grouped_numbers_and_bare_addresses(spark):
    valid = [n for n in range(4 * 10**15, 4 * 10**15 + 400) if passes(2, str(n))]
    rows = [(i, f"note {i} my card {n} end or just call +1 (555) 010-2{i:03} now or write to me{i}@x.org too") for i, n in enumerate(valid)]
    unseen = [("my card", "4111 1111 1111 1112", "card"), ("just call", "(743) 555-3824", "phone"), ("just call", "743 555 3824", "phone"),
              ("write to", "anna@intranet", "email"), ("my card", "4111-1111 1111-1112", "card")]
    rows += [(900 + i, f"so {before} {value}{end} and on") for i, (before, value, _) in enumerate(unseen) for end in [",."[i % 2]]]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (before, value, kind) in enumerate(unseen):
        start = len(f"so {before} ")
        assert got[900 + i]["base"] == []
        assert [tuple(s) for s in got[900 + i]["spans"]] == [(start, KINDS.index(kind), start + len(value))], value


def test_values_beside_valid_ones_stay_candidates(spark):
    text = "a 12345678 10.0.0.1 b 1234567 7@x.org c 4111x1111 d 2024-01-05T10:00 e 12 f"
    found = spark.createDataFrame([(text,)], "text string").select(F.regexp_extract_all("text", F.lit(_VALUE), F.lit(0)))
    assert found.first()[0] == ["12345678", "10.0.0.1", "1234567", "7@x.org", "4111x1111", "2024-01-05T10:00"]


def test_redaction(spark, odd_documents):
    rows = [(1, "é me@x.org, +1 (555) 010-2345!", 9, "a"), (2, None, None, "b"), (3, "10.0.0.1", 8, "c"), (4, "clean", 5, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string")
    got = {r["doc_id"]: r for r in redact(docs).collect()}
    assert got[1]["text"] == "é [email], [phone]!" and got[1]["n_chars"] == 19 and got[1]["spans"] == "a"
    assert (got[2]["text"], got[3]["text"], got[4]["text"]) == (None, "[ip]", "clean")
    assert redact(odd_documents).columns == odd_documents.columns


def plain_words(text, start):
    """The two words before a place in a text, or None."""
    words = text[:start].lower().split()
    return " ".join(words[-2:]) if len(words) > 1 else None


def test_the_words_before_a_value_count_whatever_they_are(spark):
    long = "w" * 90
    texts = ["phone 5551234 fax 5559876", f"{long} {long} 5551234 x", "a b@c.org,10.0.0.1 and 5551234 5559876", " 5551234", "x 5551234"]
    texts += [" ".join(f"w{i % 7} call +1 555 010 {i:04} or {i:07}" for i in range(900))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in _mentions(docs, ["doc_id"]).collect():
        text = texts[row["doc_id"]]
        assert row["__other"] or row["doc_id"] == 9
        for m in [*row["__base"], *row["__other"]]:
            assert m["pattern"] == plain_words(text, m["start"]), text[:100]


def test_values_that_share_characters_with_valid_ones_are_no_candidates(spark):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choices(PIECES, k=draw.randrange(1, 40)))) for i in range(800)]
    for row in _mentions(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect():
        text = rows[row["doc_id"]][1]
        values = [m.span() for m in re.finditer(_VALUE.replace(r"\p{Punct}", re.escape("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")), text, re.ASCII)]
        free = [v for v in values if not any(s < v[1] and v[0] < e for s, _, e in plain(text))]
        assert [(m["start"], m["end"]) for m in row["__other"]] == free, text


def test_redaction_of_many_values(spark):
    text = " ".join(f"é{i} m{i}@x.org,10.0.0.{i % 300}" for i in range(3000))
    spans, at, out = plain(text), 0, []
    for start, kind, end in spans:
        if end > at:
            out += [text[at : max(at, start)], f"[{KINDS[kind]}]"]
            at = end
    got = redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"]
    assert got == "".join(out) + text[at:]
