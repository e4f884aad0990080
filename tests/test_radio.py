"""Radio jobs: DuckDB SQL for lookups and filters, plain-Python rules for classification."""

import json

import pandas as pd
import pytest

from pitwall.operators import radio as R
from pitwall.plans import radio as P
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]

SQL_CASES = [
    ("filter_transcripts", P.filter_transcripts_query),
    ("resolve_car_number", P.resolve_car_number_query),
    ("race_recordings", P.race_recordings_query),
    ("grand_prix_from_url", P.grand_prix_names),
    ("radio_event_time_parts", P.radio_event_time_parts),
    ("radio_session_time", P.radio_session_time),
    ("radio_topic_flags", P.radio_topic_flags),
    ("radio_primary_event", P.radio_primary_event),
    ("radio_secondary_events", P.radio_secondary_events),
    ("radio_action_type", P.radio_action_type),
    ("radio_urgency_tone", P.radio_urgency_tone),
    ("radio_transcript_confidence", P.radio_transcript_confidence),
    ("radio_car_issue", P.radio_car_issue),
    ("radio_label_distribution", P.radio_label_distribution),
    ("radio_signal_totals", P.radio_signal_totals),
    ("radio_event_counts", P.radio_event_counts),
    ("radio_race_means", P.radio_race_means),
    ("radio_session_features", P.radio_session_features),
    ("radio_label_counts", P.radio_label_counts),
    ("radio_secondary_counts", P.radio_secondary_counts),
    ("radio_event_summary", P.radio_event_summary),
    ("radio_confidence_summary", P.radio_confidence_summary),
    ("radio_preview", P.radio_preview),
    ("radio_events_csv", P.radio_events_csv),
    ("build_radio_events", P.build_radio_events),
]


# Each row is worked out by hand from the rules: text, primary and secondary events, action,
# urgency, tone, words, quality, confidence, car issue (type, severity) and evidence.
# The transcripts are made up for the test.
EXAMPLES = [
    ("Box box", "pit_call", [], "pit_now", "high", "urgent", 2, "low", 0.5, ("none", "none"), ["Box box"]),
    ("We pit next lap", "pit_call", [], "pit_soon", "high", "urgent", 4, "medium", 0.7, ("none", "none"),
     ["We pit next lap"]),
    ("Stay out please", "information_only", [], "stay_out", "low", "neutral", 3, "medium", 0.35, ("none", "none"), []),
    ("Push hard", "tire_strategy", ["pace_management"], "push", "medium", "neutral", 2, "low", 0.5, ("none", "none"),
     ["Push hard"]),
    ("Conserve energy", "pace_management", [], "conserve", "medium", "neutral", 2, "low", 0.5, ("none", "none"),
     ["Conserve energy"]),
    ("Look after the soft set", "tire_strategy", [], "manage_tires", "medium", "neutral", 5, "medium", 0.7,
     ("none", "none"), ["Look after the soft set"]),
    ("Defend the line", "defending", [], "defend", "medium", "neutral", 3, "medium", 0.7, ("none", "none"),
     ["Defend the line"]),
    ("Overtake him", "overtaking", [], "overtake", "low", "neutral", 2, "low", 0.5, ("none", "none"), ["Overtake him"]),
    ("Front wing broken", "damage_issue", [], "report_issue", "high", "negative", 3, "medium", 0.7,
     ("wing_damage", "moderate"), ["Front wing broken"]),
    ("Floor loose", "damage_issue", [], "report_issue", "high", "negative", 2, "low", 0.5, ("floor_damage", "moderate"),
     ["Floor loose"]),
    ("A puncture", "damage_issue", [], "report_issue", "high", "negative", 2, "low", 0.5, ("unknown", "moderate"),
     ["A puncture"]),
    ("Gearbox feels odd", "mechanical_issue", [], "report_issue", "medium", "negative", 3, "medium", 0.7,
     ("gearbox", "minor"), ["Gearbox feels odd"]),
    ("Hydraulic pressure low", "mechanical_issue", [], "report_issue", "medium", "negative", 3, "medium", 0.7,
     ("unknown", "minor"), ["Hydraulic pressure low"]),
    ("Yellow ahead", "safety", [], "acknowledge_info", "high", "urgent", 2, "low", 0.5, ("none", "none"),
     ["Yellow ahead"]),
    ("Rain in ten minutes", "weather", [], "unknown", "low", "neutral", 4, "medium", 0.7, ("none", "none"),
     ["Rain in ten minutes"]),
    ("Blue flag for the lapped car", "traffic", [], "unknown", "low", "neutral", 6, "medium", 0.7, ("none", "none"),
     ["Blue flag for the lapped", "e flag for the lapped car"]),
    ("Great win", "celebration", [], "acknowledge_info", "low", "positive", 2, "low", 0.5, ("none", "none"), []),
    ("I know", "information_only", [], "acknowledge_info", "high", "urgent", 2, "low", 0.35, ("none", "none"), []),
    ("Tyres are gone", "information_only", [], "acknowledge_info", "low", "neutral", 3, "medium", 0.35,
     ("none", "none"), []),
    ("The gap to the car behind is four seconds, pace is good", "pace_management", [], "unknown", "medium", "neutral",
     12, "high", 0.85, ("none", "none"), ["four seconds, pace is good"]),
]


def test_rule_examples(spark):
    rows = [(f"u{i:02}", text) for i, (text, *_) in enumerate(EXAMPLES)]
    df = spark.createDataFrame(rows, "recording_url string, transcript_cleaned string")
    out = R.classify(df).orderBy("recording_url").collect()
    for row, (text, *want) in zip(out, EXAMPLES, strict=True):
        issue = row["car_issue_signal"]
        got = [
            row["primary_event_type"], row["secondary_event_types"], row["action_type"], row["urgency_level"],
            row["sentiment_tone"], row["word_count"], row["transcript_quality"], row["confidence"],
            (issue["issue_type"], issue["severity"]), row["evidence_phrases"],
        ]
        assert got == want, text
        assert row["action_required"] == (want[2] not in ("acknowledge_info", "unknown")), text
        assert (row["notes"] == "") == (want[7] >= 0.7), text


def test_evidence_keeps_five_distinct_snippets_in_topic_order(spark):
    # Made up for the test: six topics far apart, so that their snippets do not meet.
    gap = " " + "x" * 20 + " "
    text = gap.join(["box", "yellow", "puncture", "engine", "drizzle", "traffic"])
    df = spark.createDataFrame([("a", text)], "recording_url string, transcript_cleaned string")
    x = "x" * 14
    assert R.classify(df).first()["evidence_phrases"] == [
        f"box {x}", f"{x} yellow {x}", f"{x} puncture {x}", f"{x} engine {x}", f"{x} drizzle {x}"
    ]


def test_unicode_words_and_whitespace(spark):
    rows = [
        ("a", "\t  Box box now \n"),  # padded with tab, newline and no-break space
        ("b", "Steering is odd in corners"),
        ("c", "pitting for softs"),
        ("d", "pit   stop in one"),
        ("e", "éboxé"),  # accented letters are word characters, so no whole word 'box'
        ("f", "   "),
        ("g", None),
    ]
    df = spark.createDataFrame(rows, "recording_url string, transcript string")
    out = {r["recording_url"]: r for r in R.classify(R.usable_transcripts(df)).collect()}
    assert set(out) == {"a", "b", "c", "d", "e"}
    assert out["a"]["transcript_cleaned"] == "Box box now"
    assert out["a"]["pit"] and out["a"]["action_type"] == "pit_now"
    assert out["b"]["car_issue_signal"]["issue_type"] == "battery"
    assert out["c"]["pit"] and not out["c"]["tire"]
    assert list(out["d"]["evidence_phrases"]) == ["pit   stop in one"]
    assert not out["e"]["pit"]


def test_summary_template(spark):
    df = spark.createDataFrame(
        [("weather", ["tire_strategy"]), ("damage_issue", ["pit_call", "safety", "traffic"]),
         ("information_only", [])],
        "primary_event_type string, secondary_event_types array<string>",
    )
    got = [r[0] for r in df.select(R.event_summary()).collect()]
    assert got == [
        "Weather. tire strategy related communication.",
        "Damage Issue. pit call. safety related communication.",
        "General information exchanged.",
    ]


def test_event_report_nests_counts(spark):
    root = data_dir("sf0.01")
    events = P._events(spark, root)
    doc = json.loads(P.event_report(events).first()["report"])
    counts = events.groupBy("year", "driver_abb", "primary_event_type").count().collect()
    assert doc["Status"] == "Success"
    assert sum(len(v) for d in doc["Year"].values() for v in d.values()) == len(counts)
    for r in counts:
        assert doc["Year"][str(r["year"])][r["driver_abb"]][r["primary_event_type"]] == r["count"]


def test_event_report_empty(spark):
    empty = P._events(spark, data_dir("sf0.01")).limit(0)
    assert json.loads(P.event_report(empty).first()["report"]) == {"Status": "No events produced", "Year": {}}


def test_label_counts_are_complete(spark):
    out = P.radio_label_counts(spark, data_dir("sf0.01"))
    assert len(out.columns) == 2 + len(R.EVENT_TYPES) + len(R.ACTION_TYPES)
    events = P._events(spark, data_dir("sf0.01")).dropna(subset=["session_key", "driver_number"])
    total = sum(sum(r[c] for c in out.columns if c.startswith("event_")) for r in out.collect())
    assert total == events.count()


def test_confidence_summary_matches_pandas(spark):
    root = data_dir("sf0.01")
    got = P.radio_confidence_summary(spark, root).first().asDict()
    conf = P.classified(P._messages(spark, root)).select("confidence").toPandas()["confidence"]
    assert got["count"] == len(conf)
    assert got["mean"] == pytest.approx(conf.mean())
    assert got["std"] == pytest.approx(conf.std())
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert got[name] == pytest.approx(conf.quantile(q))


def test_preview_order(spark):
    root = data_dir("odd")
    out = P.radio_preview(spark, root).collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    assert len(out) == 5
    times = [r["recording_time"] for r in out]
    assert times == sorted(times)
    assert all(len(r["transcript_preview"]) <= 100 for r in out)


def test_race_means_round_trip(spark):
    root = data_dir("sf0.01")
    events = P._events(spark, root).toPandas()
    means = P.radio_race_means(spark, root).toPandas()
    assert means["radio_event_count"].sum() == len(events)
    from decimal import ROUND_HALF_EVEN, Decimal

    def exact_mean(values):
        total = sum(Decimal(str(v)) for v in values) / len(values)
        return float(total.quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))

    g = events.groupby(["driver_abb", "year", "grand_prix_name"])["confidence"].agg(exact_mean)
    m = means.set_index(["driver_abb", "year", "grand_prix_name"])["radio_confidence"]
    pd.testing.assert_series_equal(g.sort_index(), m.sort_index(), check_names=False)
