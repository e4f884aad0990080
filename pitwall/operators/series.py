"""Car telemetry as chunked time series.

Telemetry is by far the largest table, and one race or one car may hold a large share of
it, so no operator here partitions by race or by car alone.  Samples are hash-partitioned
once by ``(race, chunk)``, where ``chunk`` is a fixed slice of session time (one minute by
default).  Work that runs along a car's whole series - a running distance, a forward fill,
an as-of lookup - is done inside each chunk with ordinary windows, and what crosses a chunk
boundary is carried by a small per-chunk summary: one row per car and chunk, windowed per
car over at most ``session length / chunk width`` rows.  The summaries and every other
lookup (laps, weather, race attributes) are packed into one row per ``(race, chunk)`` and
joined on exactly the partition keys, so the large side is never shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pitwall import RACE_KEYS
from pitwall.session import ensure_worker_imports, materialize

RACE = list(RACE_KEYS)
SERIES = RACE + ["driver_code"]
PART = RACE + ["chunk"]

CHUNK_US = 60_000_000  # width of a time chunk: one minute of session time
BAND_US = 1_000_000  # running-position band: one second each side
WEATHER_TOLERANCE_US = 60_000_000  # nearest weather reading within one minute
GEAR_RANGE = (0, 8)  # valid gears
NANOMETRES = 1e9  # in a metre
TASK_ROWS = 500_000  # samples that one task sorts at a time

LAP_COLUMNS = ["LapNumber", "DriverNumber", "TyreLife", "Compound", "Team", "TrackStatus", "Driver"]
WEATHER_COLUMNS = [
    "AirTemp", "Humidity", "Pressure", "TrackTemp", "WindSpeed", "WindDirection", "Rainfall",
]

COMPARED = ["driver_code", "SessionTime", "seq", "relative_distance"]  # what running positions depend on

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def staged(df: DataFrame) -> DataFrame:
    """Store samples once in the shared folder, for jobs and branches that read them several times.

    They are stored by column and compressed: each branch (edge lending, instants, cars,
    ranking) reads only the columns it needs, and inside
    :func:`pitwall.session.temporary_tables` the copy is deleted with the block.
    """
    return materialize(df, "samples")


def chunk_index(t: Column | str, chunk_us: int = CHUNK_US) -> Column:
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / F.lit(chunk_us)).cast("long")


def usable_samples(telemetry: DataFrame, chunk_us: int = CHUNK_US) -> DataFrame:
    """Samples with a session time, one row per ``seq``, hash-partitioned by race and chunk.

    Repeated deliveries of one ``seq`` are identical, so they stand side by side in the order
    that later windows along a car need as well: one sort serves both.  Large tables get more
    partitions than the session's default, so that what a task sorts does not grow with them.
    """
    df = telemetry.where(F.col("SessionTime").isNotNull()).withColumn(
        "chunk", chunk_index("SessionTime", chunk_us)
    )
    tasks = telemetry.count() // TASK_ROWS
    many = tasks > int(telemetry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartition(tasks, *PART) if many else df.repartition(*PART)
    repeated = F.coalesce(F.col("seq") == F.lag("seq").over(_in_chunk_window()), F.lit(False))
    return spread.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")


def _in_chunk_window() -> Window:
    """A car's samples of one chunk in time order; the keys of the partitioning come first, as joins on them sort."""
    return Window.partitionBy(*PART, "driver_code").orderBy("SessionTime", "seq")


def _pack_per_chunk(summary: DataFrame, value_cols: list[str], name: str) -> DataFrame:
    """One row per (race, chunk) holding a map from car to its summary values."""
    entry = F.struct(F.col("driver_code"), F.struct(*value_cols))
    return summary.groupBy(*PART).agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def _step(difference: Callable[[str], Column]) -> Column:
    """Length of a 3-D step in whole nanometres; an axis without a difference counts as 0."""
    squares = [F.coalesce(F.nanvl(difference(c), F.lit(0.0)), F.lit(0.0)) ** 2 for c in "XYZ"]
    return F.rint(F.sqrt(sum(squares[1:], squares[0])) * NANOMETRES).cast("long")


def distance_and_gear(samples: DataFrame, gear_range: tuple[int, int] = GEAR_RANGE) -> DataFrame:
    """Running distance travelled and repaired gear for chunked samples.

    The samples with their in-chunk windows are stored (see :func:`staged`); what
    this returns joins them with a small per-chunk context of carried values.

    ``relative_distance`` is the running sum, over the car's whole session ordered by time
    then ``seq``, of the 3-D step to the previous sample, where an axis difference with a
    NULL side counts as 0.  Steps are summed as whole nanometres, which gives one total in any
    order: a car that stands still keeps its distance to the last digit, also across a chunk
    edge.  ``gear`` is the sample's own gear when it lies in ``gear_range``,
    else the last valid gear before it, else the first valid gear after it.
    ``raw_gear`` keeps the original value.
    """
    lo, hi = gear_range
    w = _in_chunk_window()
    running = w.rowsBetween(_UNB, Window.currentRow)

    df = (
        samples.withColumn("_step", _step(lambda c: F.col(c) - F.lag(c).over(w)))
        .withColumn("_local", F.sum("_step").over(running))
        .withColumn("_gear_ok", F.when(F.col("nGear").between(lo, hi), F.col("nGear")))
        .withColumn("_gear_fill", F.last("_gear_ok", ignorenulls=True).over(running))
    )
    # The in-chunk windows feed both the per-chunk summary and the rows themselves;
    # storing them here computes each window once.
    df = staged(df)

    order_key = F.struct("SessionTime", "seq")
    ok_key = F.when(F.col("_gear_ok").isNotNull(), order_key)
    point = F.struct("X", "Y", "Z")
    summary = df.groupBy(*SERIES, "chunk").agg(
        F.min_by(point, order_key).alias("_first_p"),
        F.max_by(point, order_key).alias("_last_p"),
        F.max("_local").alias("_inner"),
        F.max_by("_gear_ok", ok_key).alias("_last_gear"),
        F.min_by("_gear_ok", ok_key).alias("_first_gear"),
    )
    ws = Window.partitionBy(*SERIES).orderBy("chunk")
    before = ws.rowsBetween(_UNB, -1)

    summary = (
        summary.withColumn("_prev_p", F.lag("_last_p").over(ws))
        .withColumn("_boundary", _step(lambda c: F.col("_first_p")[c] - F.col("_prev_p")[c]))
        .withColumn(
            "_offset",
            F.coalesce(F.sum(F.col("_boundary") + F.col("_inner")).over(before), F.lit(0))
            + F.col("_boundary"),
        )
        .withColumn("_carry_gear", F.last("_last_gear", ignorenulls=True).over(before))
        .withColumn(
            "_series_gear", F.first("_first_gear", ignorenulls=True).over(ws.rowsBetween(_UNB, _UNF))
        )
    )
    packed = _pack_per_chunk(summary, ["_offset", "_carry_gear", "_series_gear"], "_series_ctx")
    packed = materialize(packed, "series-context")
    ctx = F.try_element_at(F.col("_series_ctx"), F.col("driver_code"))
    return (
        df.join(packed, PART, "left")
        .withColumn("relative_distance", (ctx["_offset"] + F.col("_local")) / NANOMETRES)
        .withColumn("raw_gear", F.col("nGear"))
        .withColumn(
            "gear",
            F.coalesce(
                F.col("_gear_ok"), F.col("_gear_fill"), ctx["_carry_gear"], ctx["_series_gear"]
            ),
        )
        .drop("_step", "_local", "_gear_ok", "_gear_fill", "_series_ctx")
    )


def running_position(
    samples: DataFrame,
    band_us: int = BAND_US,
    chunk_us: int = CHUNK_US,
    include_self: bool = True,
) -> DataFrame:
    """Running race position of every sample from distance travelled.

    For a sample at time ``t`` with distance ``d``: each car of the race (its own included,
    unless ``include_self`` is false) that has samples in ``[t - band, t + band]`` counts
    with its greatest distance in that band, and the position is 1 plus the number of those
    maxima strictly above ``d``.  Distance never falls along a car's series, so a car's
    maximum in the band is its last sample at or before ``t + band``, provided that sample
    is no earlier than ``t - band``.

    Each minute of a race is one group, swept once: its samples are sorted by car and time, and
    one binary search per car finds that car's last sample in the band of every sample.  A
    minute is small however long the race, and its work does not depend on how many drivers
    other races have.  Samples within ``band`` of a chunk edge are lent to the neighbouring
    chunk so that every band is complete; ``band`` is at most a chunk.  Only these few are
    copied, with the columns that count: the samples themselves keep their partitioning.
    Input: chunked samples with ``relative_distance``; output adds ``position``.
    """
    ensure_worker_imports(samples.sparkSession)
    t, start = F.col("SessionTime"), F.col("chunk") * F.lit(chunk_us)
    earlier, later = t < start + F.lit(band_us), t >= start + F.lit(chunk_us - band_us)
    neighbours = F.array_compact(F.array(F.when(earlier, F.col("chunk") - 1), F.when(later, F.col("chunk") + 1)))
    lent = samples.where(earlier | later).select(
        *[F.col(c).alias(c) for c in [*RACE, *COMPARED]], F.explode(neighbours).alias("chunk")
    )
    placed = StructType([*samples.schema.fields, StructField("position", IntegerType())])
    return samples.groupBy(*PART).cogroup(lent.groupBy(*PART)).applyInArrow(
        lambda minute, edges: _placed(minute, edges, band_us, include_self), placed
    )


def _placed(minute: pa.Table, edges: pa.Table, band: int, include_self: bool) -> pa.Table:
    """The minute's samples with their position among them and the ``edges`` lent by its neighbours."""
    own = minute.num_rows
    above = np.ones(own, np.int32)
    if own:
        cars, *numbers = ([*minute[c].chunks, *edges[c].chunks] for c in COMPARED)
        car = pa.chunked_array(cars).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        time, seq, distance = (pa.chunked_array(parts).to_numpy() for parts in numbers)
        order = np.lexsort((seq, time, car))
        for rows in np.split(order, np.flatnonzero(np.diff(car[order])) + 1):
            if car[rows[0]] < 0:
                continue
            last = np.searchsorted(time[rows], time[:own] + band, side="right") - 1
            ahead = (last >= 0) & (time[rows][last] >= time[:own] - band) & (distance[rows][last] > distance[:own])
            if not include_self:
                ahead &= car[:own] != car[rows[0]]
            above += ahead
    return minute.append_column("position", pa.array(above))


def lap_intervals(laps: DataFrame) -> DataFrame:
    """Usable laps as validity intervals per race and driver.

    Laps need a lap number and a start time; each (race, driver, lap) keeps its latest
    delivery; at a shared start time the greater lap number wins.  A lap is valid from its
    start until the next lap's start (``_next`` is NULL for the last lap).
    """
    usable = laps.where(F.col("LapNumber").isNotNull() & F.col("LapStartTime").isNotNull())
    payload = F.struct("LapStartTime", *[c for c in LAP_COLUMNS if c != "LapNumber"])
    latest = usable.groupBy(*RACE, "Driver", "LapNumber").agg(
        F.max_by(payload, "received_seq").alias("_lap")
    )
    latest = latest.select(*RACE, "LapNumber", "_lap.*")
    per_start = latest.groupBy(*RACE, "Driver", "LapStartTime").agg(
        F.max_by(F.struct(*LAP_COLUMNS), "LapNumber").alias("_lap")
    )
    w = Window.partitionBy(*RACE, "Driver").orderBy("LapStartTime")
    return per_start.select(
        *RACE, F.col("Driver").alias("driver_code"), "LapStartTime",
        F.lead("LapStartTime").over(w).alias("_next"), "_lap",
    )


def lap_context(intervals: DataFrame, series_last_chunk: DataFrame, chunk_us: int = CHUNK_US) -> DataFrame:
    """Per (race, chunk): map from car to the laps valid at some time in that chunk.

    A lap spans the chunks from its start to just before the next lap; the last lap runs to
    the car's last chunk.  Laps of cars without telemetry drop out here.
    """
    spans = intervals.join(series_last_chunk, SERIES).select(
        *SERIES, "LapStartTime", "_lap",
        chunk_index("LapStartTime", chunk_us).alias("_from"),
        F.coalesce(chunk_index(F.col("_next") - 1, chunk_us), F.col("_last_chunk")).alias("_to"),
    )
    spans = spans.where(F.col("_to") >= F.col("_from")).withColumn(
        "chunk", F.explode(F.sequence("_from", "_to"))
    )
    lap = F.struct(F.col("LapStartTime").alias("start"), F.col("_lap").alias("lap"))
    per_car = spans.groupBy(*SERIES, "chunk").agg(F.array_sort(F.collect_list(lap)).alias("_laps"))
    return per_car.groupBy(*PART).agg(
        F.map_from_entries(F.collect_list(F.struct("driver_code", "_laps"))).alias("_lap_ctx")
    )


def lap_at(time_col: str = "SessionTime") -> Column:
    """The lap in force at ``time_col``: the latest valid lap start at or before it."""
    laps = F.try_element_at(F.col("_lap_ctx"), F.col("driver_code"))
    t = F.col(time_col)
    return F.array_max(F.filter(laps, lambda x: x["start"] <= t))["lap"]


def weather_context(
    weather: DataFrame, tolerance_us: int = WEATHER_TOLERANCE_US, chunk_us: int = CHUNK_US
) -> DataFrame:
    """Per (race, chunk): the readings within ``tolerance`` of some time in that chunk."""
    usable = weather.where(F.col("Time").isNotNull())
    spans = usable.select(
        *RACE, F.struct("Time", *WEATHER_COLUMNS).alias("_r"),
        F.explode(
            F.sequence(
                chunk_index(F.col("Time") - F.lit(tolerance_us), chunk_us),
                chunk_index(F.col("Time") + F.lit(tolerance_us), chunk_us),
            )
        ).alias("chunk"),
    )
    return spans.groupBy(*PART).agg(F.collect_list("_r").alias("_wx_ctx"))


def weather_at(time_col: str = "SessionTime", tolerance_us: int = WEATHER_TOLERANCE_US) -> Column:
    """The nearest reading within ``tolerance`` (inclusive) of ``time_col``; ties go to the earlier."""
    t = F.col(time_col)
    near = F.filter(F.col("_wx_ctx"), lambda r: F.abs(r["Time"] - t) <= F.lit(tolerance_us))
    ranked = F.transform(
        near, lambda r: F.struct(F.abs(r["Time"] - t).alias("gap"), r["Time"].alias("at"), r.alias("r"))
    )
    return F.array_min(ranked)["r"]


def series_summary(samples: DataFrame) -> DataFrame:
    """One row per car and chunk with its first time; small, keyed by car and chunk."""
    return samples.groupBy(*SERIES, "chunk").agg(F.min("SessionTime").alias("_first_t"))
