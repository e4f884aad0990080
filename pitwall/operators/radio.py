"""Team-radio classification by keyword rules, as native column expressions.

Thirteen topics are matched as whole words (Unicode word boundaries, any case); inside a
term a space matches zero or more whitespace characters.  From the topic flags follow the
primary and secondary event labels, the requested action, urgency and tone, a quality
and confidence score, evidence snippets, a car-issue record, strategy and racecraft signal
records and a one-sentence summary.  Nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import strip_text

# Topic term lists, in matching order.  A space stands for zero or more whitespace characters.
TOPIC_TERMS: dict[str, list[str]] = {
    "pit": ["box", "pit", "pitting", "pit stop", "pit lane", "pit wall", "pit now", "box box"],
    "tire": ["tyre", "tire", "soft", "medium", "hard", "inter", "wet", "compound", "graining",
             "degradation", "deg", "blistering", "wear"],
    "safety": ["yellow", "safety car", "vsc", "virtual", "red flag", "caution", "incident", "crash",
               "off", "barrier", "debris"],
    "pace": ["push", "pushing", "attack", "lift", "coast", "lift and coast", "delta", "target", "pace",
             "manage", "conserve", "save"],
    "damage": ["damage", "wing", "floor", "puncture", "broken", "loose", "endplate"],
    "mech": ["engine", "power unit", "gearbox", "brake", "battery", "ers", "mgu", "overheating",
             "temperature", "cooling", "hydraulic", "steering"],
    "weather": ["rain", "wet", "dry", "drizzle", "shower", "spray", "standing water"],
    "overtake": ["overtake", "pass", "passing", "move", "sent it", "inside", "outside", "late brake"],
    "defend": ["defend", "defending", "cover", "position", "hold", "protect"],
    "drs": ["drs", "detection", "activation"],
    "traffic": ["traffic", "blue flag", "backmarker", "lapped"],
    "gap": ["gap", "interval", "behind", "ahead", "margin", "undercut", "overcut"],
    "positive": ["well done", "great", "nice", "perfect", "brilliant", "fantastic", "good job", "p1",
                 "p2", "p3", "win", "winner", "podium", "congratulations"],
}
TOPICS = list(TOPIC_TERMS)
# Topics whose matches are quoted as evidence, in scan order.
EVIDENCE_TOPICS = ["pit", "tire", "safety", "pace", "damage", "mech", "weather", "overtake", "defend",
                   "drs", "traffic"]

# Primary label by topic, in priority order; no topic hit gives information_only.
PRIMARY_ORDER = [
    ("pit", "pit_call"), ("damage", "damage_issue"), ("mech", "mechanical_issue"),
    ("safety", "safety"), ("weather", "weather"), ("tire", "tire_strategy"),
    ("pace", "pace_management"), ("overtake", "overtaking"), ("defend", "defending"),
    ("traffic", "traffic"), ("positive", "celebration"),
]
# Secondary labels, in listing order (weather is never secondary).
SECONDARY_ORDER = [
    ("tire", "tire_strategy"), ("pit", "pit_call"), ("safety", "safety"),
    ("pace", "pace_management"), ("damage", "damage_issue"), ("mech", "mechanical_issue"),
    ("overtake", "overtaking"), ("defend", "defending"), ("traffic", "traffic"),
    ("positive", "celebration"),
]
EVENT_TYPES = [
    "pit_call", "tire_strategy", "pace_management", "safety", "weather", "damage_issue",
    "mechanical_issue", "overtaking", "defending", "traffic", "celebration", "information_only",
]
SECONDARY_TYPES = [e for e in EVENT_TYPES if e != "information_only"]
ACTION_TYPES = [
    "pit_now", "pit_soon", "stay_out", "push", "conserve", "manage_tires", "defend", "overtake",
    "report_issue", "acknowledge_info", "unknown",
]
# Car issue type by plain substring, tried in this order when a mechanical topic is hit.
MECH_ISSUES = [
    ("engine", "engine"), ("power unit", "engine"), ("brake", "brakes"), ("gearbox", "gearbox"),
    ("battery", "battery"), ("ers", "battery"), ("overheat", "overheating"),
    ("temperature", "overheating"), ("steering", "steering"),
]
SEVERITY_CODES = {"none": 0, "minor": 1, "moderate": 2}
LOW_CONFIDENCE_NOTE = "Low confidence — transcript may be noisy or too short for reliable classification."
EVIDENCE_CONTEXT = 15  # characters kept on each side of an evidence match
EVIDENCE_LIMIT = 5

STRATEGY_FIELDS = ["pit_related", "tire_related", "fuel_saving", "pace_change", "weather_related",
                   "safety_related"]
RACECRAFT_FIELDS = ["traffic_mentioned", "overtake_mentioned", "defend_mentioned", "drs_mentioned",
                    "gap_management_mentioned"]


def topic_pattern(topic: str) -> str:
    """Case-insensitive whole-word alternation of a topic's terms, in listed order."""
    alternatives = "|".join(term.replace(" ", r"\s*") for term in TOPIC_TERMS[topic])
    return rf"(?iU)\b({alternatives})\b"


def _text(col: str) -> Column:
    return F.col(col)


def _lower(col: str) -> Column:
    return F.lower(F.col(col))


def usable_transcripts(df: DataFrame, text_col: str = "transcript") -> DataFrame:
    """Rows whose transcript, stripped of outer whitespace, is non-empty; adds ``transcript_cleaned``."""
    cleaned = strip_text(F.coalesce(F.col(text_col), F.lit("")))
    return df.withColumn("transcript_cleaned", cleaned).where(F.length("transcript_cleaned") > 0)


def with_topic_flags(df: DataFrame, text_col: str = "transcript_cleaned") -> DataFrame:
    """Add the 13 boolean topic flags."""
    return df.withColumns({t: F.coalesce(_text(text_col).rlike(topic_pattern(t)), F.lit(False)) for t in TOPICS})


def primary_event() -> Column:
    expr = F.lit("information_only")
    for topic, label in reversed(PRIMARY_ORDER):
        expr = F.when(F.col(topic), F.lit(label)).otherwise(expr)
    return expr


def secondary_events(primary_col: str = "primary_event_type") -> Column:
    hits = [F.when(F.col(t) & (F.col(primary_col) != F.lit(label)), F.lit(label)) for t, label in SECONDARY_ORDER]
    return F.array_compact(F.array(*hits))


def action_type(text_col: str = "transcript_cleaned", primary_col: str = "primary_event_type") -> Column:
    low = _lower(text_col)
    primary = F.col(primary_col)
    return (
        F.when((primary == "pit_call") & low.contains("box"), F.lit("pit_now"))
        .when(primary == "pit_call", F.lit("pit_soon"))
        .when(low.contains("stay out"), F.lit("stay_out"))
        .when(low.contains("push") | low.contains("attack"), F.lit("push"))
        .when(low.contains("conserve") | low.contains("save") | low.contains("lift and coast"), F.lit("conserve"))
        .when(F.col("tire") & (low.contains("manage") | low.contains("look after")), F.lit("manage_tires"))
        .when(F.col("defend"), F.lit("defend"))
        .when(F.col("overtake"), F.lit("overtake"))
        .when(F.col("damage") | F.col("mech"), F.lit("report_issue"))
        .when(primary.isin("information_only", "celebration", "safety"), F.lit("acknowledge_info"))
        .otherwise(F.lit("unknown"))
    )


def action_required(action_col: str = "action_type") -> Column:
    return ~F.col(action_col).isin("acknowledge_info", "unknown")


def urgency_level(text_col: str = "transcript_cleaned", primary_col: str = "primary_event_type") -> Column:
    primary = F.col(primary_col)
    return (
        F.when(primary.isin("pit_call", "damage_issue", "safety") | _lower(text_col).contains("now"), F.lit("high"))
        .when(primary.isin("mechanical_issue", "pace_management", "tire_strategy", "defending"), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def sentiment_tone(urgency_col: str = "urgency_level") -> Column:
    return (
        F.when(F.col("positive"), F.lit("positive"))
        .when(F.col("damage") | F.col("mech"), F.lit("negative"))
        .when(F.col(urgency_col) == "high", F.lit("urgent"))
        .otherwise(F.lit("neutral"))
    )


def word_count(text_col: str = "transcript_cleaned") -> Column:
    return F.regexp_count(_text(text_col), F.lit(r"(?U)\S+")).cast("int")


def transcript_quality(words_col: str = "word_count") -> Column:
    w = F.col(words_col)
    return F.when(w < 3, F.lit("low")).when(w < 8, F.lit("medium")).otherwise(F.lit("high"))


def confidence(quality_col: str = "transcript_quality") -> Column:
    hits = sum(F.col(t).cast("int") for t in TOPICS)
    quality = F.col(quality_col)
    return (
        F.when((hits >= 2) & (quality == "high"), F.lit(0.85))
        .when((hits >= 1) & (quality != "low"), F.lit(0.7))
        .when(hits >= 1, F.lit(0.5))
        .otherwise(F.lit(0.35))
    )


def notes(confidence_col: str = "confidence") -> Column:
    return F.when(F.col(confidence_col) >= 0.7, F.lit("")).otherwise(F.lit(LOW_CONFIDENCE_NOTE))


def _topic_snippets(text: Column, topic: str) -> Column:
    """Snippets around each match of one topic, left to right, stripped, empty ones dropped.

    ``split`` yields the text between matches and ``regexp_extract_all`` the matches, so
    running sums of their lengths give each match's offset.
    """
    pattern = topic_pattern(topic)
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<struct<s:int,e:int>>").alias("spans"))

    def step(acc, x):
        s = acc["pos"] + F.length(x["gap"])
        e = s + F.length(x["hit"])
        return F.struct(e.alias("pos"), F.array_append(acc["spans"], F.struct(s.alias("s"), e.alias("e"))).alias("spans"))

    spans = F.aggregate(pairs, start, step)["spans"]
    n = F.length(text)

    def snippet(span):
        lo = F.greatest(F.lit(0), span["s"] - EVIDENCE_CONTEXT)
        hi = F.least(n, span["e"] + EVIDENCE_CONTEXT)
        return strip_text(F.substring(text, lo + 1, hi - lo))

    return F.filter(F.transform(spans, snippet), lambda s: F.length(s) > 0)


def evidence_phrases(text_col: str = "transcript_cleaned") -> Column:
    """Up to five distinct snippets, topic by topic in scan order, each match left to right."""
    text = _text(text_col)
    allsnips = F.concat(*[_topic_snippets(text, t) for t in EVIDENCE_TOPICS])
    return F.slice(F.array_distinct(allsnips), 1, EVIDENCE_LIMIT)


def car_issue(text_col: str = "transcript_cleaned") -> Column:
    low = _lower(text_col)
    damage_type = (
        F.when(low.contains("wing"), F.lit("wing_damage"))
        .when(low.contains("floor"), F.lit("floor_damage"))
        .otherwise(F.lit("unknown"))
    )
    mech_type = F.lit("unknown")
    for needle, kind in reversed(MECH_ISSUES):
        mech_type = F.when(low.contains(needle), F.lit(kind)).otherwise(mech_type)
    issue_type = F.when(F.col("damage"), damage_type).when(F.col("mech"), mech_type).otherwise(F.lit("none"))
    severity = F.when(F.col("damage"), F.lit("moderate")).when(F.col("mech"), F.lit("minor")).otherwise(F.lit("none"))
    return F.struct(
        (F.col("damage") | F.col("mech")).alias("has_issue"),
        issue_type.alias("issue_type"),
        severity.alias("severity"),
    )


def strategy_signal(text_col: str = "transcript_cleaned") -> Column:
    low = _lower(text_col)
    return F.struct(
        F.col("pit").alias("pit_related"),
        F.col("tire").alias("tire_related"),
        (low.contains("fuel") | low.contains("lift and coast")).alias("fuel_saving"),
        F.col("pace").alias("pace_change"),
        F.col("weather").alias("weather_related"),
        F.col("safety").alias("safety_related"),
    )


def racecraft_signal() -> Column:
    return F.struct(
        F.col("traffic").alias("traffic_mentioned"),
        F.col("overtake").alias("overtake_mentioned"),
        F.col("defend").alias("defend_mentioned"),
        F.col("drs").alias("drs_mentioned"),
        F.col("gap").alias("gap_management_mentioned"),
    )


def event_summary(primary_col: str = "primary_event_type", secondary_col: str = "secondary_event_types") -> Column:
    primary = F.col(primary_col)
    secondary = F.col(secondary_col)
    title = F.initcap(F.translate(primary, "_", " "))
    rest = F.transform(F.slice(secondary, 1, 2), lambda s: F.translate(s, "_", " "))
    templated = F.concat(F.array_join(F.concat(F.array(title), rest), ". "), F.lit(" related communication."))
    return (
        F.when(primary == "pit_call", F.lit("Pit call communicated."))
        .when(primary == "celebration", F.lit("Positive message or celebration."))
        .when((primary == "information_only") & (F.size(secondary) == 0), F.lit("General information exchanged."))
        .otherwise(templated)
    )


def classify(df: DataFrame, text_col: str = "transcript_cleaned", evidence: bool = True) -> DataFrame:
    """All radio rules on a cleaned transcript column; topic flags stay as columns."""
    out = with_topic_flags(df, text_col)
    out = out.withColumn("primary_event_type", primary_event())
    out = out.withColumn("secondary_event_types", secondary_events())
    out = out.withColumn("action_type", action_type(text_col))
    out = out.withColumn("action_required", action_required())
    out = out.withColumn("urgency_level", urgency_level(text_col))
    out = out.withColumns(
        {
            "sentiment_tone": sentiment_tone(),
            "speaker_direction": F.lit("unknown"),
            "word_count": word_count(text_col),
        }
    )
    out = out.withColumn("transcript_quality", transcript_quality())
    out = out.withColumn("confidence", confidence())
    out = out.withColumns(
        {
            "notes": notes(),
            "car_issue_signal": car_issue(text_col),
            "strategy_signal": strategy_signal(text_col),
            "racecraft_signal": racecraft_signal(),
            "summary": event_summary(),
        }
    )
    if evidence:
        out = out.withColumn("evidence_phrases", evidence_phrases(text_col))
    return out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named ``parent_child``; lists stay lists."""
    from pyspark.sql import types as T

    def walk(prefix: list[str], dtype, path: Column):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(prefix + [f.name], f.dataType, path[f.name])
        else:
            yield path.alias(sep.join(prefix))

    cols = []
    for field in df.schema.fields:
        cols.extend(walk([field.name], field.dataType, F.col(field.name)))
    return df.select(*cols)
