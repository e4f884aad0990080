"""Team-radio jobs: recordings of race sessions, classified events, roll-ups and reports.

Every transcript is classified by the keyword rules of :mod:`pitwall.operators.radio`,
which are native column expressions, so classification is a narrow, whole-stage-codegen
projection over the message table.  Lookups (car numbers, session starts) are small
dimension tables joined by key; Spark broadcasts them only when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise.  Roll-ups are
ordinary grouped aggregates with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import grand_prix_from_url, iso_instant, mean_half_even, strip_text
from pitwall.operators import radio as R
from pitwall.plans.laps import final_deliveries
from pitwall.sources.sinks import write_csv, write_json, write_layer, write_text_document
from pitwall.sources.tables import read_table

RADIO_YEARS = (2024, 2025)  # years the radio silver table keeps
RACE_SESSION = "Race"  # session type whose recordings and start time the radio jobs use
SPRINT = "Sprint"  # name of a race session that is a sprint
UNKNOWN_DRIVER = "UNK"

SIGNAL_COLUMNS = [
    *[f"strategy_signal_{f}" for f in R.STRATEGY_FIELDS],
    "car_issue_signal_has_issue",
    "car_issue_signal_issue_type",
    "car_issue_signal_severity",
    *[f"racecraft_signal_{f}" for f in R.RACECRAFT_FIELDS],
]
EVENT_COLUMNS = [
    "session_key", "meeting_key", "year", "driver_number", "driver_abb", "recording_time",
    "radio_session_time", "grand_prix_name", "recording_url", "transcript_cleaned",
    "transcript_quality", "primary_event_type", "secondary_event_types", "action_required",
    "action_type", *SIGNAL_COLUMNS, "confidence",
]
# Boolean signals averaged per driver and race, in output order.
MEAN_SIGNALS = [
    *[f"strategy_signal_{f}" for f in R.STRATEGY_FIELDS],
    "car_issue_signal_has_issue",
    *[f"racecraft_signal_{f}" for f in R.RACECRAFT_FIELDS],
]
# Output name of each strategy and racecraft total, from its signal field.
STRATEGY_TOTALS = [
    ("pit_related", "strategy_pit_total"), ("tire_related", "strategy_tire_total"),
    ("fuel_saving", "strategy_fuel_saving_total"), ("pace_change", "strategy_pace_change_total"),
    ("weather_related", "strategy_weather_total"), ("safety_related", "strategy_safety_total"),
]
RACECRAFT_TOTALS = [
    ("traffic_mentioned", "racecraft_traffic_total"), ("overtake_mentioned", "racecraft_overtake_total"),
    ("defend_mentioned", "racecraft_defend_total"), ("drs_mentioned", "racecraft_drs_total"),
    ("gap_management_mentioned", "racecraft_gap_total"),
]
PREVIEW_ROWS = 5
PREVIEW_CHARS = 100


# ---------------------------------------------------------------------------------------
# Operators on DataFrames
# ---------------------------------------------------------------------------------------


def filter_transcripts(messages: DataFrame, session_key: int | None = None) -> DataFrame:
    """Transcripts worth classifying: optionally one session, stripped, blanks dropped."""
    df = messages if session_key is None else messages.where(F.col("session_key") == F.lit(session_key))
    return R.usable_transcripts(df).drop("transcript")


def transcript_counts(messages: DataFrame, session_key: int | None = None) -> DataFrame:
    """One row: transcripts kept, skipped (blank or null) and considered, in one pass."""
    df = messages if session_key is None else messages.where(F.col("session_key") == F.lit(session_key))
    usable = F.length(strip_text(F.coalesce(F.col("transcript"), F.lit("")))) > 0
    return df.agg(
        F.count_if(usable).alias("kept"),
        F.count_if(~usable).alias("skipped"),
        F.count("*").alias("total"),
    )


def car_number_codes(roster: DataFrame) -> DataFrame:
    """Car number to driver code; one code per number (the least, should a number repeat)."""
    return (
        roster.where(F.col("driver_number").isNotNull())
        .groupBy("driver_number")
        .agg(F.min("driver_code").alias("_code"))
    )


def resolve_car_number(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``driver_abb``: the roster's code for the car number, ``UNK`` when unknown or NULL."""
    return (
        df.join(car_number_codes(roster), "driver_number", "left")
        .withColumn("driver_abb", F.coalesce(F.col("_code"), F.lit(UNKNOWN_DRIVER)))
        .drop("_code")
    )


def race_recordings(messages: DataFrame, sessions: DataFrame, session_key: int | None = None) -> DataFrame:
    """Recordings of race sessions; with ``session_key``, that session's recordings whatever its type."""
    if session_key is not None:
        return messages.where(F.col("session_key") == F.lit(session_key))
    races = sessions.where(F.col("session_type") == RACE_SESSION).select("session_key")
    return messages.join(races, "session_key", "left_semi")


def with_time_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``recording_time`` (UTC instant) and its UTC ``year`` and ``month``; drop unparseable."""
    return (
        df.withColumn("recording_time", iso_instant(date_col))
        .where(F.col("recording_time").isNotNull())
        .withColumns(
            {"year": F.year("recording_time").cast("int"), "month": F.month("recording_time").cast("int")}
        )
    )


def race_starts(sessions: DataFrame) -> DataFrame:
    """Start instant of each race session by session key (NULL when unparseable)."""
    return sessions.where(F.col("session_type") == RACE_SESSION).groupBy("session_key").agg(
        F.min(iso_instant("date_start")).alias("session_start")
    )


def seconds_between(later: Column, earlier: Column, digits: int = 1) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded half to even on exact microseconds."""
    diff_us = F.unix_micros(later) - F.unix_micros(earlier)
    scale = 10 ** digits
    return F.rint(diff_us / F.lit(1_000_000 / scale)) / F.lit(float(scale))


def with_session_time(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``radio_session_time``: seconds since the race session started, to one decimal."""
    return (
        df.join(race_starts(sessions), "session_key", "left")
        .withColumn("radio_session_time", seconds_between(F.col("recording_time"), F.col("session_start")))
        .drop("session_start")
    )


def classified(messages: DataFrame, session_key: int | None = None, evidence: bool = False) -> DataFrame:
    """Usable transcripts with every radio rule applied (topic flags kept as columns)."""
    return R.classify(filter_transcripts(messages, session_key), evidence=evidence)


def radio_events(
    messages: DataFrame,
    sessions: DataFrame,
    roster: DataFrame,
    years=RADIO_YEARS,
    session_key: int | None = None,
) -> DataFrame:
    """Radio silver rows: classified transcripts keyed to driver, race and race time, flat."""
    kept = with_time_parts(filter_transcripts(messages, session_key))
    if years is not None:
        kept = kept.where(F.col("year").isin([int(y) for y in years]))
    df = resolve_car_number(kept, roster)
    df = with_session_time(df, sessions)
    df = df.withColumn("grand_prix_name", grand_prix_from_url("recording_url"))
    df = R.classify(df, evidence=False)
    return R.flatten_structs(df).select(*EVENT_COLUMNS)


def event_report(events: DataFrame) -> DataFrame:
    """One row with the JSON count report: year, then driver, then primary event type.

    Counts are aggregated per (year, driver, label) before anything is nested, so the last
    single-row step sees at most years x drivers x labels entries.
    """
    counts = events.groupBy("year", "driver_abb", "primary_event_type").agg(F.count("*").alias("n"))
    per_driver = counts.groupBy("year", "driver_abb").agg(
        F.map_from_entries(F.collect_list(F.struct("primary_event_type", "n"))).alias("labels")
    )
    per_year = per_driver.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("driver_abb", "labels"))).alias("drivers")
    )
    doc = per_year.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), "drivers"))).alias("Year")
    )
    status = F.when(F.size("Year") > 0, F.lit("Success")).otherwise(F.lit("No events produced"))
    return doc.select(F.to_json(F.struct(status.alias("Status"), F.col("Year"))).alias("report"))


def silver_report(
    messages: DataFrame, sessions: DataFrame, roster: DataFrame, session_key: int | None = None
) -> DataFrame:
    """One row: the nested event counts of a radio run, and the transcripts it kept and skipped."""
    report = event_report(radio_events(messages, sessions, roster, session_key=session_key))
    counts = transcript_counts(messages, session_key).select("kept", "skipped")
    both = report.unionByName(counts, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("report", "kept", "skipped")])


def pit_call_outcomes(events: DataFrame, sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Every pit call of a race session, the lap it came on and the lap of the stop that followed.

    A driver's laps of one race travel as one short array, so each call looks its laps up in
    place.  A call before the first lap, or without a later stop, keeps NULLs.
    """
    races = sessions.where(F.col("session_type") == RACE_SESSION).select(
        "session_key", F.col("year").alias("race_year"), F.col("location").alias("race_location"),
        F.when(F.col("session_name") == SPRINT, F.lit("S")).otherwise(F.lit("R")).alias("session_type"),
    )
    calls = events.where(F.col("primary_event_type") == "pit_call").select(
        "session_key", "recording_url", "driver_abb", "recording_time"
    ).join(races, "session_key")
    driven = final_deliveries(laps, ["LapStartDate", "PitInTime"])
    lap = F.struct("LapStartDate", "LapNumber", F.col("PitInTime").isNotNull().alias("stopped"))
    keys = ["race_year", "race_location", "session_type", "driver_abb"]
    by_driver = driven.withColumnRenamed("Driver", "driver_abb").groupBy(*keys).agg(F.collect_list(lap).alias("_laps"))
    started = F.filter("_laps", lambda x: x["LapStartDate"] <= F.col("recording_time"))
    stops = F.filter("_laps", lambda x: x["stopped"] & (x["LapNumber"] >= F.col("call_lap")))
    return (
        calls.join(by_driver, keys, "left")
        .withColumn("call_lap", F.array_max(started)["LapNumber"])
        .withColumn("pit_lap", F.array_min(F.transform(stops, lambda x: x["LapNumber"])))
        .select(
            "recording_url", "driver_abb", "race_year", "race_location", "session_type", "recording_time",
            "call_lap", "pit_lap", (F.col("pit_lap") - F.col("call_lap")).alias("laps_to_stop"),
        )
    )


def race_means(events: DataFrame) -> DataFrame:
    """Per driver, year and race: mean confidence and signal rates (4 decimals) and event count."""
    aggs = [mean_half_even("confidence", 4).alias("radio_confidence")]
    aggs += [mean_half_even(F.col(c).cast("int"), 4).alias(f"radio_{c}") for c in MEAN_SIGNALS]
    aggs.append(F.count("*").alias("radio_event_count"))
    return events.groupBy("driver_abb", "year", "grand_prix_name").agg(*aggs)


def session_features(events: DataFrame) -> DataFrame:
    """Per session and car: volume, action and issue counts, mean severity, signal totals."""
    keys = ["session_key", "driver_number", "driver_abb", "year"]
    severity = F.coalesce(
        *[F.when(F.col("car_issue_signal_severity") == k, F.lit(v)) for k, v in R.SEVERITY_CODES.items()]
    )
    aggs = [
        F.count("*").alias("total_transmissions"),
        F.count_if(F.col("action_required")).alias("action_required_count"),
        F.count_if(F.col("car_issue_signal_has_issue")).alias("issue_count"),
        F.avg(severity.cast("double")).alias("issue_severity_mean"),
    ]
    aggs += [F.count_if(F.col(f"strategy_signal_{f}")).alias(name) for f, name in STRATEGY_TOTALS]
    aggs += [F.count_if(F.col(f"racecraft_signal_{f}")).alias(name) for f, name in RACECRAFT_TOTALS]
    out = events.dropna(subset=keys).groupBy(*keys).agg(*aggs)
    ratio = F.col("action_required_count") / F.col("total_transmissions")
    cols = [*keys, "total_transmissions", "action_required_count", ratio.alias("action_required_ratio"),
            "issue_count", "issue_severity_mean", *[n for _, n in STRATEGY_TOTALS],
            *[n for _, n in RACECRAFT_TOTALS]]
    return out.select(*cols)


def label_counts(events: DataFrame) -> DataFrame:
    """Per session and car: count of each primary label and each action over fixed vocabularies."""
    keys = ["session_key", "driver_number"]
    aggs = [F.count_if(F.col("primary_event_type") == v).alias(f"event_{v}_count") for v in R.EVENT_TYPES]
    aggs += [F.count_if(F.col("action_type") == v).alias(f"action_{v}_count") for v in R.ACTION_TYPES]
    return events.dropna(subset=keys).groupBy(*keys).agg(*aggs)


def secondary_counts(events: DataFrame) -> DataFrame:
    """Per session and car: transcripts listing each secondary label (labels never repeat in a list)."""
    keys = ["session_key", "driver_number"]
    aggs = [
        F.count_if(F.coalesce(F.array_contains("secondary_event_types", v), F.lit(False))).alias(
            f"secondary_{v}_count"
        )
        for v in R.SECONDARY_TYPES
    ]
    return events.dropna(subset=keys).groupBy(*keys).agg(*aggs)


def event_counts(events: DataFrame) -> DataFrame:
    """Number of events by year, driver and primary event type."""
    return events.groupBy("year", "driver_abb", "primary_event_type").agg(F.count("*").alias("count"))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Frequency of each primary event type, urgency level and action type, largest first."""
    kinds = ["primary_event_type", "urgency_level", "action_type"]
    long = labelled.select(*kinds).unpivot([], kinds, "label_kind", "label")
    freq = long.groupBy("label_kind", "label").agg(F.count("*").alias("frequency"))
    return freq.orderBy("label_kind", F.col("frequency").desc(), "label")


def confidence_summary(labelled: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of confidence.

    The exact percentile keeps one counter per distinct value; confidence takes four.
    """
    c = F.col("confidence")
    return labelled.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("p25"),
        F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"),
        F.max(c).alias("max"),
    )


def signal_totals(labelled: DataFrame) -> DataFrame:
    """How many transcripts raise each strategy signal, one row per signal."""
    totals = labelled.agg(
        *[F.count_if(F.col("strategy_signal")[f]).alias(f) for f in R.STRATEGY_FIELDS]
    )
    return totals.unpivot([], R.STRATEGY_FIELDS, "signal", "total")


def preview(labelled: DataFrame, n: int = PREVIEW_ROWS, chars: int = PREVIEW_CHARS) -> DataFrame:
    """First ``n`` classified transcripts in time order, text cut to ``chars`` characters."""
    order = [F.col("recording_time"), F.col("recording_url"), F.col("transcript_cleaned")]
    top = labelled.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "recording_time", "recording_url", "primary_event_type", "action_type", "confidence",
        F.substring("transcript_cleaned", 1, chars).alias("transcript_preview"),
    )


def csv_view(events: DataFrame) -> DataFrame:
    """The exported columns, with the label list as JSON text as it is written."""
    return events.select(
        "recording_url", "driver_abb", "primary_event_type",
        F.to_json("secondary_event_types").alias("secondary_event_types"), "action_type", "confidence",
    )


# ---------------------------------------------------------------------------------------
# Jobs that write
# ---------------------------------------------------------------------------------------


def write_recordings(recordings: DataFrame, path: str) -> bool:
    """Radio bronze: save the recordings as JSON records; nothing is written when empty."""
    return write_json(recordings, path)


def write_radio_silver(events: DataFrame, path: str, report_path: str | None = None) -> None:
    """Radio silver: the flat event table by year and session, and optionally the nested count report."""
    write_layer(events, path, ["year", "session_key"])
    if report_path is not None:
        write_text_document(event_report(events), "report", report_path)


def write_events_csv(events: DataFrame, path: str) -> None:
    """Export the flat events as CSV with a header; lists are written as JSON text."""
    write_csv(events, path)


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "radio_messages")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return radio_events(
        _messages(spark, root), read_table(spark, root, "radio_sessions"),
        read_table(spark, root, "driver_roster"),
    )


def _labelled(spark: SparkSession, root: str, evidence: bool = False) -> DataFrame:
    return classified(_messages(spark, root), evidence=evidence)


def filter_transcripts_query(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts worth classifying, stripped, from every session."""
    return filter_transcripts(_messages(spark, root)).select(
        "session_key", "meeting_key", "driver_number", "date", "recording_url", "transcript_cleaned"
    )


def resolve_car_number_query(spark: SparkSession, root: str) -> DataFrame:
    """Driver code of every recording's car number."""
    df = resolve_car_number(_messages(spark, root), read_table(spark, root, "driver_roster"))
    return df.select("recording_url", "driver_number", "driver_abb")


def race_recordings_query(spark: SparkSession, root: str) -> DataFrame:
    """Recordings made in race sessions."""
    return race_recordings(_messages(spark, root), read_table(spark, root, "radio_sessions"))


def build_radio_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Radio bronze rows (write with :func:`write_recordings`)."""
    return race_recordings_query(spark, root)


def radio_session_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from the race session's start to every recording with a parseable time."""
    df = with_session_time(with_time_parts(_messages(spark, root)), read_table(spark, root, "radio_sessions"))
    return df.select("recording_url", "session_key", "recording_time", "radio_session_time")


def grand_prix_names(spark: SparkSession, root: str) -> DataFrame:
    """Race name from the dated folder of every distinct recording URL."""
    urls = _messages(spark, root).select("recording_url").distinct()
    return urls.withColumn("grand_prix_name", grand_prix_from_url("recording_url"))


def radio_event_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Recording instant in UTC with its UTC year and month."""
    return with_time_parts(_messages(spark, root)).select("recording_url", "date", "recording_time", "year", "month")


def build_radio_events(spark: SparkSession, root: str) -> DataFrame:
    """Radio silver rows (write with :func:`write_radio_silver`)."""
    return _events(spark, root)


def radio_event_report(spark: SparkSession, root: str) -> DataFrame:
    return event_report(_events(spark, root))


def radio_silver_report(spark: SparkSession, root: str) -> DataFrame:
    """The radio run's event counts with its kept and skipped transcripts."""
    return silver_report(_messages(spark, root), read_table(spark, root, "radio_sessions"),
                         read_table(spark, root, "driver_roster"))


def pit_call_outcomes_query(spark: SparkSession, root: str) -> DataFrame:
    return pit_call_outcomes(_events(spark, root), read_table(spark, root, "radio_sessions"),
                             read_table(spark, root, "lap_times"))


def radio_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exported event columns (write the full table with :func:`write_events_csv`)."""
    return csv_view(_events(spark, root))


def radio_race_means(spark: SparkSession, root: str) -> DataFrame:
    return race_means(_events(spark, root))


def radio_session_features(spark: SparkSession, root: str) -> DataFrame:
    return session_features(_events(spark, root))


def radio_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return label_counts(_events(spark, root))


def radio_secondary_counts(spark: SparkSession, root: str) -> DataFrame:
    return secondary_counts(_events(spark, root))


def radio_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_counts(_events(spark, root))


def radio_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return label_distribution(_labelled(spark, root))


def radio_confidence_summary(spark: SparkSession, root: str) -> DataFrame:
    return confidence_summary(_labelled(spark, root))


def radio_signal_totals(spark: SparkSession, root: str) -> DataFrame:
    return signal_totals(_labelled(spark, root))


def radio_preview(spark: SparkSession, root: str) -> DataFrame:
    labelled = R.classify(with_time_parts(filter_transcripts(_messages(spark, root))), evidence=False)
    return preview(labelled)


def radio_topic_flags(spark: SparkSession, root: str) -> DataFrame:
    return R.with_topic_flags(filter_transcripts(_messages(spark, root))).select(
        "recording_url", "transcript_cleaned", *R.TOPICS
    )


def radio_primary_event(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("recording_url", "transcript_cleaned", "primary_event_type")


def radio_secondary_events(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select(
        "recording_url", "transcript_cleaned", "primary_event_type", "secondary_event_types"
    )


def radio_action_type(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("recording_url", "transcript_cleaned", "action_type", "action_required")


def radio_urgency_tone(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select(
        "recording_url", "transcript_cleaned", "urgency_level", "sentiment_tone", "speaker_direction"
    )


def radio_transcript_confidence(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select(
        "recording_url", "transcript_cleaned", "word_count", "transcript_quality", "confidence", "notes"
    )


def radio_evidence_phrases(spark: SparkSession, root: str) -> DataFrame:
    df = R.usable_transcripts(_messages(spark, root))
    return df.select("recording_url", "transcript_cleaned", R.evidence_phrases().alias("evidence_phrases"))


def radio_car_issue(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select(
        "recording_url", "transcript_cleaned", "car_issue_signal.has_issue", "car_issue_signal.issue_type",
        "car_issue_signal.severity",
    )


def radio_signals(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("recording_url", "transcript_cleaned", "strategy_signal", "racecraft_signal")


def radio_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("recording_url", "transcript_cleaned", "summary")
