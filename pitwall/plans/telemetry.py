"""Bronze and silver telemetry jobs, and the queries built on them.

Bronze: exported car telemetry becomes samples with distance travelled and running
position.  Silver: bronze is cleaned (gear repair), limited to complete series, aligned in
time with laps and weather, dated, numbered, and trimmed of each race's first instant.

Both are one lazy plan over all races.  Telemetry is shuffled once, by race and time
chunk (see :mod:`pitwall.operators.series`); laps, weather and race attributes reach it as
one small row per chunk joined on those same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import location_slug, seconds_from_micros
from pitwall.operators import race as race_ops
from pitwall.operators import series as S
from pitwall.session import materialize
from pitwall.sources.sinks import write_layer
from pitwall.sources.tables import read_table

RACE = S.RACE
SERIES = S.SERIES
PART = S.PART

TICK_US = 100_000  # the common clock of resampled telemetry
HOLD_US = 1_000_000  # how long a sample may stand for the ticks after it

# The bronze layer as stored.  ``repaired_gear`` falls out of the pass that sums distances, so
# silver takes it from here and needs no second pass along each car's series.
BRONZE_LAYER = (
    "race_year int, race_location string, session_type string, driver_code string, seq bigint, "
    "session_time bigint, x double, y double, z double, speed double, rpm double, gear int, drs int, "
    "brake boolean, relative_distance double, position int, repaired_gear int"
)
# Bronze columns that silver works on under their exported names.
_EXPORTED = {
    "session_time": "SessionTime", "x": "X", "y": "Y", "z": "Z", "speed": "Speed", "rpm": "RPM",
    "drs": "DRS", "brake": "Brake",
}


@dataclass(frozen=True)
class SilverScope:
    """Which races a silver run covers, and the alignment settings."""

    years: object = race_ops.DEFAULT_YEARS
    locations: object = None
    session_type: object = race_ops.DEFAULT_SESSION
    chunk_us: int = S.CHUNK_US
    band_us: int = S.BAND_US
    weather_tolerance_us: int = S.WEATHER_TOLERANCE_US


# ---------------------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------------------


def chunked_bronze(
    telemetry: DataFrame, chunk_us: int = S.CHUNK_US, band_us: int = S.BAND_US, repair: bool = False
) -> DataFrame:
    """Chunked samples with distance and running position (raw column names kept).

    With ``repair`` the gear column is replaced by the repaired gear.
    """
    samples = S.usable_samples(telemetry, chunk_us)
    with_distance = S.distance_and_gear(samples)
    positioned = S.running_position(with_distance, band_us=band_us, chunk_us=chunk_us)
    if repair:
        return positioned
    return positioned.withColumn("gear", F.col("raw_gear"))


def bronze_columns(chunked: DataFrame, *extra: str) -> DataFrame:
    """Rename chunked samples to the bronze layout, with any ``extra`` columns after it."""
    return chunked.select(
        "race_year", "race_location", "session_type", "driver_code", "seq",
        F.col("SessionTime").alias("session_time"),
        F.col("X").alias("x"), F.col("Y").alias("y"), F.col("Z").alias("z"),
        F.col("Speed").alias("speed"), F.col("RPM").alias("rpm"),
        F.col("gear").cast("int").alias("gear"), F.col("DRS").alias("drs"),
        F.col("Brake").alias("brake"), "relative_distance", "position", *extra,
    )


def build_bronze(telemetry: DataFrame, chunk_us: int = S.CHUNK_US, band_us: int = S.BAND_US) -> DataFrame:
    """Exported telemetry to bronze samples: renamed, deduplicated, with distance and position."""
    return bronze_columns(chunked_bronze(telemetry, chunk_us, band_us))


def resample(bronze: DataFrame, tick_us: int = TICK_US, hold_us: int = HOLD_US) -> DataFrame:
    """Every car's samples on one clock: a row per tick, copied from the latest sample before it.

    Ticks are the whole multiples of ``tick_us`` on the session clock.  A sample serves the ticks
    from its own time until the next sample of its series, and at most ``hold_us``; longer gaps
    stay gaps.  The next sample is found within one-minute chunks, and past a chunk's end from
    the first times of the chunks, so no task holds a whole series.
    """
    samples = bronze.withColumn("chunk", S.chunk_index("session_time"))
    firsts = samples.groupBy(*SERIES, "chunk").agg(F.min("session_time").alias("_first"))
    by_chunk = Window.partitionBy(*SERIES).orderBy("chunk")
    later = firsts.withColumn("_later", F.lead("_first").over(by_chunk)).drop("_first")
    in_chunk = Window.partitionBy(*SERIES, "chunk").orderBy("session_time", "seq")
    following = F.coalesce(F.lead("session_time").over(in_chunk), F.col("_later"))

    def tick_from(time: Column) -> Column:
        return F.ceil(time / F.lit(tick_us))

    last = F.floor((F.col("session_time") + F.lit(hold_us)) / F.lit(tick_us))
    served = (
        samples.join(later, [*SERIES, "chunk"])
        .withColumn("_from", tick_from(F.col("session_time")))
        .withColumn("_to", F.least(last, tick_from(following) - 1))
        .where(F.col("_to") >= F.col("_from"))
    )
    ticks = F.explode(F.sequence("_from", "_to"))
    return served.withColumn("_tick", ticks).select(
        *SERIES, (F.col("_tick") * tick_us).alias("tick"), F.col("seq").alias("sample_seq"),
        "x", "y", "z", "speed", "rpm", "gear", "drs", "brake", "relative_distance", "position",
    )


def bronze_layer(telemetry: DataFrame, scope: SilverScope) -> DataFrame:
    """Bronze rows as stored: each sample's own gear and the repaired one."""
    chunked = chunked_bronze(telemetry, scope.chunk_us, scope.band_us, repair=True)
    both = chunked.withColumn("repaired_gear", F.col("gear").cast("int")).withColumn("gear", F.col("raw_gear"))
    return bronze_columns(both, "repaired_gear")


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Write bronze partitioned by race and driver; a rerun replaces only what it writes."""
    write_layer(bronze, path, SERIES)


# ---------------------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------------------


def _chunk_context(
    samples: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    scope: SilverScope,
) -> DataFrame:
    """One row per (race, chunk) of kept races: laps, weather and race attributes.

    The summary (a row per car and chunk) is stored: its many uses then read the samples once.
    """
    summary = materialize(S.series_summary(samples), "series-summary")
    series_last = summary.groupBy(*SERIES).agg(F.max("chunk").alias("_last_chunk"))
    intervals = S.lap_intervals(laps)
    complete = race_ops.complete_series(summary, intervals, weather)
    kept_summary = summary.join(complete, SERIES, "left_semi")
    races = kept_summary.groupBy(*RACE).agg(
        F.min("_first_t").alias("_race_first"),
        F.array_sort(F.collect_set("driver_code")).alias("_cars"),
    )
    races = race_ops.attach_race_date(races, calendar)
    races = races.join(race_ops.assign_race_id(races, scope.years, scope.locations), RACE)
    chunks = kept_summary.select(*PART).distinct()
    lap_ctx = S.lap_context(intervals, series_last, scope.chunk_us)
    wx_ctx = S.weather_context(weather, scope.weather_tolerance_us, scope.chunk_us)
    return (
        chunks.join(races, RACE)
        .join(lap_ctx, PART, "left")
        .join(wx_ctx, PART, "left")
    )


def silver_chunked(
    telemetry: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    scope: SilverScope = SilverScope(),
    stage_bronze: bool = False,
) -> DataFrame:
    """Silver rows before the final layout, keyed by race and chunk.

    With ``stage_bronze`` the cleaned bronze samples are stored once in the shared
    folder, so the per-chunk context and the final join read the stored samples instead
    of recomputing distance and position.
    """
    tel = race_ops.select_scope(telemetry, scope.years, scope.locations, scope.session_type)
    bronze = chunked_bronze(tel, scope.chunk_us, scope.band_us, repair=True)
    if stage_bronze:
        bronze = S.staged(bronze)
    return silver_from_chunked(bronze, laps, weather, calendar, scope)


def silver_from_chunked(
    bronze: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    scope: SilverScope = SilverScope(),
) -> DataFrame:
    """Silver rows from chunked bronze samples (repaired gear, distance, position).

    Lets one job compute the chunked samples once and use them for both the bronze
    layer and silver.
    """
    bronze = race_ops.select_scope(bronze, scope.years, scope.locations, scope.session_type)
    lap = race_ops.select_scope(laps, scope.years, scope.locations, scope.session_type)
    wx = race_ops.select_scope(weather, scope.years, scope.locations, scope.session_type)
    cal = race_ops.select_scope(calendar, scope.years, scope.locations, None)
    context = _chunk_context(bronze, lap, wx, cal, scope)
    joined = bronze.join(context, PART).where(
        F.array_contains(F.col("_cars"), F.col("driver_code"))
        & (F.col("SessionTime") > F.col("_race_first"))
    )
    return joined.withColumns(
        {"_lap": S.lap_at("SessionTime"), "_wx": S.weather_at("SessionTime", scope.weather_tolerance_us)}
    )


def silver_from_bronze(
    bronze: DataFrame, laps: DataFrame, weather: DataFrame, calendar: DataFrame, scope: SilverScope = SilverScope()
) -> DataFrame:
    """Silver rows from the stored bronze layer, with ``lap_driver`` and ``weather_time`` of what they matched."""
    samples = bronze.drop("gear").withColumnsRenamed({**_EXPORTED, "repaired_gear": "gear"})
    samples = samples.withColumn("chunk", S.chunk_index("SessionTime", scope.chunk_us))
    silver = silver_columns(silver_from_chunked(samples, laps, weather, calendar, scope))
    return silver.drop("chunk").withColumnsRenamed({"_lap_driver": "lap_driver", "_weather_time": "weather_time"})


def race_ids(telemetry: DataFrame, scope: SilverScope = SilverScope()) -> DataFrame:
    """All races in scope that have timed samples, numbered from zero."""
    scoped = race_ops.select_scope(telemetry, scope.years, scope.locations, scope.session_type)
    return race_ops.assign_race_id(scoped.where(F.col("SessionTime").isNotNull()), scope.years, scope.locations)


def silver_columns(chunked: DataFrame) -> DataFrame:
    lap = F.col("_lap")
    wx = F.col("_wx")
    return chunked.select(
        "race_year", "race_location", "session_type", "driver_code", "seq",
        seconds_from_micros("SessionTime").alias("session_time"),
        F.col("X").alias("x"), F.col("Y").alias("y"), F.col("Z").alias("z"),
        F.col("Speed").alias("speed"), F.col("RPM").alias("rpm"),
        F.col("gear").cast("int").alias("gear"), F.col("DRS").alias("drs"),
        F.col("Brake").alias("brake"), "relative_distance", "position",
        lap["LapNumber"].alias("LapNumber"), lap["DriverNumber"].alias("DriverNumber"),
        lap["TyreLife"].alias("TyreLife"), lap["Compound"].alias("Compound"),
        lap["Team"].alias("Team"), lap["TrackStatus"].alias("TrackStatus"),
        *[wx[c].alias(c) for c in S.WEATHER_COLUMNS],
        "race_id", "race_date",
        lap["Driver"].alias("_lap_driver"),
        wx["Time"].alias("_weather_time"),
        "chunk",
    )


def build_silver(
    telemetry: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    scope: SilverScope = SilverScope(),
    keep_lap_driver: bool = False,
    stage_bronze: bool = False,
    keep_chunk: bool = False,
) -> DataFrame:
    """Bronze telemetry cleaned and aligned with laps, weather, race date and race id.

    ``keep_lap_driver`` keeps the matched lap's ``Driver`` as ``_lap_driver`` (the feature
    table uses it as the target driver, NULL before the first lap), and the time of the matched
    weather reading as ``_weather_time``.  ``keep_chunk`` keeps
    the time chunk the rows are partitioned by, so later per-instant work can reuse that
    partitioning instead of shuffling silver again.
    """
    out = silver_columns(silver_chunked(telemetry, laps, weather, calendar, scope, stage_bronze))
    out = out if keep_lap_driver else out.drop("_lap_driver", "_weather_time")
    return out if keep_chunk else out.drop("chunk")


def skipped_races(
    telemetry: DataFrame, laps: DataFrame, weather: DataFrame, scope: SilverScope = SilverScope()
) -> DataFrame:
    """Races in scope that silver leaves out, with the reason: no usable weather or no usable laps."""
    tel = race_ops.select_scope(telemetry, scope.years, scope.locations, scope.session_type)
    lap = race_ops.select_scope(laps, scope.years, scope.locations, scope.session_type)
    wx = race_ops.select_scope(weather, scope.years, scope.locations, scope.session_type)
    races = tel.where(F.col("SessionTime").isNotNull()).select(*RACE).distinct()
    with_wx = wx.where(F.col("Time").isNotNull()).select(*RACE).distinct().withColumn("_wx", F.lit(True))
    with_laps = (
        lap.where(F.col("LapNumber").isNotNull() & F.col("LapStartTime").isNotNull())
        .select(*RACE).distinct().withColumn("_laps", F.lit(True))
    )
    flagged = races.join(with_wx, RACE, "left").join(with_laps, RACE, "left")
    reason = (
        F.when(F.col("_wx").isNull(), F.lit("no usable weather"))
        .when(F.col("_laps").isNull(), F.lit("no usable laps"))
    )
    return flagged.select(*RACE, reason.alias("reason")).where(F.col("reason").isNotNull())


def write_silver(silver: DataFrame, path: str) -> None:
    """Write silver partitioned by race; a rerun replaces only the races it writes."""
    write_layer(silver, path, RACE)


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def cumulative_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance travelled by each car since its session started, per sample."""
    (tel,) = _tables(spark, root, "car_telemetry")
    samples = S.distance_and_gear(S.usable_samples(tel))
    return samples.select("seq", *SERIES, "relative_distance")


def running_position(spark: SparkSession, root: str) -> DataFrame:
    """Running position of every sample against all cars within one second."""
    (tel,) = _tables(spark, root, "car_telemetry")
    out = chunked_bronze(tel)
    return out.select(
        "seq", *SERIES, F.col("SessionTime").alias("session_time"), "relative_distance", "position"
    )


def repair_gear(spark: SparkSession, root: str) -> DataFrame:
    """Invalid or missing gears replaced by the last valid one, else the next valid one."""
    (tel,) = _tables(spark, root, "car_telemetry")
    samples = S.distance_and_gear(S.usable_samples(tel))
    return samples.select("seq", *SERIES, F.col("raw_gear").cast("int"), F.col("gear").cast("int"))


def lap_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sample with the lap its car was on: the latest lap started at or before it."""
    tel, laps = _tables(spark, root, "car_telemetry", "lap_times")
    samples = S.usable_samples(tel)
    series_last = tel.groupBy(*SERIES).agg(S.chunk_index(F.max("SessionTime")).alias("_last_chunk"))
    ctx = S.lap_context(S.lap_intervals(laps), series_last)
    joined = samples.join(ctx, PART, "left").withColumn("_lap", S.lap_at("SessionTime"))
    lap = F.col("_lap")
    return joined.select(
        "seq", *SERIES, F.col("SessionTime").alias("session_time"),
        *[lap[c].alias(c) for c in ["LapNumber", "DriverNumber", "TyreLife", "Compound", "Team", "TrackStatus"]],
    )


def weather_nearest_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sample with its race's nearest weather reading within 60 seconds, or NULLs."""
    tel, wx = _tables(spark, root, "car_telemetry", "weather_samples")
    samples = S.usable_samples(tel)
    joined = samples.join(S.weather_context(wx), PART, "left").withColumn("_wx", S.weather_at("SessionTime"))
    w = F.col("_wx")
    return joined.select(
        "seq", *RACE, F.col("SessionTime").alias("session_time"), w["Time"].alias("weather_time"),
        *[w[c].alias(c) for c in S.WEATHER_COLUMNS],
    )


def complete_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Race-driver series kept by silver, with their sample and lap counts."""
    tel, laps, wx = _tables(spark, root, "car_telemetry", "lap_times", "weather_samples")
    samples = S.usable_samples(tel)
    counts = samples.groupBy(*SERIES).agg(F.count("*").alias("samples"))
    usable_laps = laps.where(F.col("LapNumber").isNotNull() & F.col("LapStartTime").isNotNull())
    lap_counts = usable_laps.groupBy(*RACE, F.col("Driver").alias("driver_code")).agg(
        F.count_distinct("LapNumber").alias("laps")
    )
    kept = race_ops.complete_series(counts, lap_counts, wx)
    return counts.join(kept, SERIES, "left_semi").join(lap_counts, SERIES).select(*SERIES, "samples", "laps")


def attach_race_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each race present in the telemetry."""
    tel, cal = _tables(spark, root, "car_telemetry", "race_calendar")
    races = tel.select(*RACE).distinct()
    return race_ops.attach_race_date(races, cal).select(*RACE, "race_date")


def trim_first_instant(spark: SparkSession, root: str) -> DataFrame:
    """Samples without those at their race's earliest instant."""
    (tel,) = _tables(spark, root, "car_telemetry")
    return S.usable_samples(race_ops.trim_first_instant(tel)).select("seq", *SERIES, "SessionTime")


def assign_race_id(spark: SparkSession, root: str) -> DataFrame:
    """Races in the default scope numbered from zero."""
    return race_ids(*_tables(spark, root, "car_telemetry"))


def build_bronze_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Bronze samples of all races (write with :func:`write_bronze`)."""
    (tel,) = _tables(spark, root, "car_telemetry")
    return build_bronze(tel)


def resample_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """All cars on one 0.1-second clock, so that 300 rows are 30 seconds for every car."""
    return resample(S.staged(build_bronze_telemetry(spark, root)))


def silver_from_tables(
    spark: SparkSession, root: str, keep_lap_driver: bool = False, staged: bool = False, keep_chunk: bool = False
) -> DataFrame:
    """Silver of the default scope from the tables under ``root``.

    ``staged`` stores the result for jobs that read silver several times (feature
    building, windows), so its alignment runs once.
    """
    tel, laps, wx, cal = _tables(spark, root, "car_telemetry", "lap_times", "weather_samples", "race_calendar")
    silver = build_silver(tel, laps, wx, cal, keep_lap_driver=keep_lap_driver, stage_bronze=True, keep_chunk=keep_chunk)
    return S.staged(silver) if staged else silver


def build_silver_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the default scope (write with :func:`write_silver`)."""
    return silver_from_tables(spark, root)


def lap_pace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and lap: samples, mean speed, distance covered, compound, mean track temperature."""
    silver = silver_from_tables(spark, root).where(F.col("LapNumber").isNotNull())
    return silver.groupBy(*SERIES, "LapNumber").agg(
        F.count("*").alias("samples"),
        F.avg("speed").alias("mean_speed"),
        (F.max("relative_distance") - F.min("relative_distance")).alias("distance"),
        F.first("Compound", ignorenulls=True).alias("compound"),
        F.avg("TrackTemp").alias("mean_track_temp"),
    )


def location_slugs(spark: SparkSession, root: str) -> DataFrame:
    """File-safe slug of each race location."""
    (tel,) = _tables(spark, root, "car_telemetry")
    return tel.select("race_location").distinct().select("race_location", location_slug("race_location").alias("slug"))


def skipped_races_query(spark: SparkSession, root: str) -> DataFrame:
    """Races of the default scope that silver leaves out, with the reason."""
    tel, laps, wx = _tables(spark, root, "car_telemetry", "lap_times", "weather_samples")
    return skipped_races(tel, laps, wx)
