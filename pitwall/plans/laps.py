"""Lap and classification records: outgoing message layouts, latest laps, standings, summaries.

These work on the delivered timing tables as they are, repeats and corrections included.
Each is a projection or a grouped aggregate keyed by race and driver; "latest" rows are
picked with ``max_by`` over an ordering struct, so no window needs a whole race in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE_KEYS
from pitwall.functions.columns import seconds_from_micros
from pitwall.sources.tables import read_table

RACE = list(RACE_KEYS)

# Outgoing lap record: output name and the lap_times column it comes from, in record order.
# Durations (microseconds) are sent in seconds.
LAP_FIELDS: list[tuple[str, str]] = [
    ("year", "race_year"), ("grand_prix", "race_location"), ("session_type", "session_type"),
    ("driver_code", "Driver"), ("driver_number", "DriverNumber"), ("team", "Team"),
    ("lap_time_seconds", "LapTime"), ("sector1_time_seconds", "Sector1Time"),
    ("sector2_time_seconds", "Sector2Time"), ("sector3_time_seconds", "Sector3Time"),
    ("position", "Position"), ("lap_number", "LapNumber"), ("stint", "Stint"),
    ("compound", "Compound"), ("tyre_life", "TyreLife"), ("fresh_tyre", "FreshTyre"),
    ("speed_i1", "SpeedI1"), ("speed_i2", "SpeedI2"), ("speed_fl", "SpeedFL"), ("speed_st", "SpeedST"),
    ("is_personal_best", "IsPersonalBest"), ("deleted", "Deleted"), ("deleted_reason", "DeletedReason"),
    ("is_accurate", "IsAccurate"), ("pit_out_time", "PitOutTime"), ("pit_in_time", "PitInTime"),
    ("sector1_session_time", "Sector1SessionTime"), ("sector2_session_time", "Sector2SessionTime"),
    ("sector3_session_time", "Sector3SessionTime"), ("lap_start_time", "LapStartTime"),
    ("lap_start_date", "LapStartDate"),
]
LAP_DURATIONS = {
    "LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "PitOutTime", "PitInTime",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime", "LapStartTime",
}
# Compact lap profiles: subsets of the full record, for narrow consumers.
LAP_PROFILES: dict[str, list[str]] = {
    "full": [name for name, _ in LAP_FIELDS],
    "short": [
        "year", "grand_prix", "session_type", "driver_code", "driver_number", "team", "lap_time_seconds",
        "sector1_time_seconds", "sector2_time_seconds", "sector3_time_seconds", "position", "lap_number",
        "stint", "compound", "tyre_life", "fresh_tyre", "speed_i1", "speed_i2", "speed_fl", "speed_st",
        "is_personal_best", "deleted", "deleted_reason", "is_accurate", "pit_out_time", "pit_in_time",
        "lap_start_time", "lap_start_date",
    ],
    "compact": [
        "year", "grand_prix", "session_type", "driver_code", "driver_number", "team", "lap_time_seconds",
        "sector1_time_seconds", "sector2_time_seconds", "sector3_time_seconds", "position", "lap_number",
        "stint", "compound", "tyre_life", "pit_out_time", "pit_in_time", "deleted", "lap_start_date",
    ],
}

# Outgoing classification record: output name and source column, in record order.
RESULT_FIELDS: list[tuple[str, str]] = [
    ("grand_prix", "race_location"), ("session_type", "session_type"), ("driver_number", "DriverNumber"),
    ("driver_code", "Abbreviation"), ("full_name", "FullName"), ("team_name", "TeamName"),
    ("grid_position", "GridPosition"), ("classified_position", "ClassifiedPosition"),
    ("position", "Position"), ("q1_time_seconds", "Q1"), ("q2_time_seconds", "Q2"),
    ("q3_time_seconds", "Q3"), ("time_seconds", "Time"), ("status", "Status"), ("points", "Points"),
]
RESULT_DURATIONS = {"Q1", "Q2", "Q3", "Time"}


def record_field(source: str, durations: set[str]) -> Column:
    """A record field: durations (microseconds) in seconds, other columns as they are."""
    return seconds_from_micros(source) if source in durations else F.col(source)


def lap_records(laps: DataFrame, profile: str = "full", send_time: Column | None = None) -> DataFrame:
    """Outgoing lap records, one per delivered lap row, with a send time.

    ``received_seq`` is kept as the record's stable key; ``send_time`` defaults to the
    current time.
    """
    wanted = set(LAP_PROFILES[profile])
    fields = [record_field(src, LAP_DURATIONS).alias(name) for name, src in LAP_FIELDS if name in wanted]
    sent = send_time if send_time is not None else F.current_timestamp()
    return laps.select("received_seq", sent.alias("timestamp_utc"), *fields)


def result_records(results: DataFrame, send_time: Column | None = None) -> DataFrame:
    """Outgoing classification records, one per delivered result row, times in seconds."""
    sent = send_time if send_time is not None else F.current_timestamp()
    fields = [record_field(src, RESULT_DURATIONS).alias(name) for name, src in RESULT_FIELDS]
    return results.select("received_seq", sent.alias("timestamp_utc"), *fields)


def numbered_laps(laps: DataFrame) -> DataFrame:
    return laps.where(F.col("LapNumber").isNotNull())


def latest_lap(laps: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each driver's most recent lap row per race: greatest lap number, then latest delivery."""
    cols = columns or [c for c in laps.columns if c not in RACE + ["Driver"]]
    order = F.struct("LapNumber", "received_seq")
    picked = numbered_laps(laps).groupBy(*RACE, "Driver").agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*RACE, "Driver", *[F.col("_row")[c].alias(c) for c in cols])


def final_deliveries(laps: DataFrame, columns: list[str]) -> DataFrame:
    """One row per race, driver and lap number: its latest delivery."""
    return (
        numbered_laps(laps)
        .groupBy(*RACE, "Driver", "LapNumber")
        .agg(F.max_by(F.struct(*columns), "received_seq").alias("_row"))
        .select(*RACE, "Driver", "LapNumber", *[F.col("_row")[c].alias(c) for c in columns])
    )


def standings_by_lap(laps: DataFrame) -> DataFrame:
    """For every lap 1..N of a race, each driver's latest lap so far, retired cars carried forward.

    A driver's deduplicated laps are ordered; each lap row stands for the race laps from
    its own (rounded up) number to just before the next one, or to the race's last lap.
    Only the driver's laps are windowed together; the race's last lap is a small aggregate.
    """
    final = final_deliveries(laps, ["Position"])
    race_last = final.groupBy(*RACE).agg(F.floor(F.max("LapNumber")).cast("int").alias("_last"))
    w = Window.partitionBy(*RACE, "Driver").orderBy("LapNumber")
    spans = (
        final.join(race_last, RACE)
        .withColumn("_from", F.ceil("LapNumber").cast("int"))
        .withColumn("_next", F.lead("LapNumber").over(w))
        .withColumn("_to", F.coalesce(F.ceil(F.col("_next")).cast("int") - 1, F.col("_last")))
        .withColumn("_from", F.greatest(F.col("_from"), F.lit(1)))
        .where(F.col("_to") >= F.col("_from"))
    )
    return spans.select(
        *RACE, F.explode(F.sequence("_from", "_to")).alias("lap"), "Driver",
        F.col("LapNumber").alias("driver_lap"), "Position",
    )


def tyre_stints(laps: DataFrame) -> DataFrame:
    """Per driver and tyre stint: its laps, compound, mean lap time and time lost per lap of tyre age.

    Of a lap's deliveries only the latest counts.  Times come from clean laps alone (accurate,
    not deleted, with a time and a tyre age).  ``loss_per_lap`` is the least-squares slope of
    lap time over tyre age, NULL where the age never changes.
    """
    columns = ["Stint", "Compound", "LapTime", "TyreLife", "IsAccurate", "Deleted"]
    stints = final_deliveries(laps, columns).where(F.col("Stint").isNotNull())
    clean = (
        F.coalesce(F.col("IsAccurate"), F.lit(False)) & ~F.coalesce(F.col("Deleted"), F.lit(False))
        & F.col("LapTime").isNotNull() & F.col("TyreLife").isNotNull()
    )
    timed = stints.withColumns(
        {"_seconds": F.when(clean, seconds_from_micros("LapTime")), "_age": F.when(clean, F.col("TyreLife"))}
    )
    return timed.groupBy(*RACE, "Driver", "Stint").agg(
        F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"),
        F.count("*").alias("laps"),
        F.when(F.min("Compound") == F.max("Compound"), F.min("Compound")).alias("compound"),
        F.count("_seconds").alias("clean_laps"),
        F.avg("_seconds").alias("mean_lap_seconds"),
        F.when(F.min("_age") < F.max("_age"), F.regr_slope("_seconds", "_age")).alias("loss_per_lap"),
    )


def lap_summary(laps: DataFrame) -> DataFrame:
    """Per race: distinct (driver, lap) pairs recorded, distinct drivers and the last lap number."""
    pairs = numbered_laps(laps).select(*RACE, "Driver", "LapNumber").distinct()
    return pairs.groupBy(*RACE).agg(
        F.count("*").alias("laps"),
        F.count_distinct("Driver").alias("drivers"),
        F.max("LapNumber").alias("last_lap"),
    )


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def lap_records_query(spark: SparkSession, root: str) -> DataFrame:
    return lap_records(read_table(spark, root, "lap_times"))


def result_records_query(spark: SparkSession, root: str) -> DataFrame:
    return result_records(read_table(spark, root, "session_results"))


def latest_lap_query(spark: SparkSession, root: str) -> DataFrame:
    cols = ["LapNumber", "received_seq", "Position", "Compound", "LapTime", "Deleted"]
    return latest_lap(read_table(spark, root, "lap_times"), cols)


def standings_by_lap_query(spark: SparkSession, root: str) -> DataFrame:
    return standings_by_lap(read_table(spark, root, "lap_times"))


def lap_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return lap_summary(read_table(spark, root, "lap_times"))


def tyre_stints_query(spark: SparkSession, root: str) -> DataFrame:
    return tyre_stints(read_table(spark, root, "lap_times"))
