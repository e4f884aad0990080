"""Race-level operators: scope, calendar dates, race ids and complete sessions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import RACE_KEYS

RACE = list(RACE_KEYS)
SERIES = RACE + ["driver_code"]

DEFAULT_YEARS = (2024, 2025)
DEFAULT_SESSION = "R"


def scope_values(value) -> list | None:
    """A scalar, a list or a comma-separated text as a list; ``None`` or ``"all"`` as no limit."""
    if value is None:
        return None
    if isinstance(value, str):
        if value.strip().lower() in ("", "all"):
            return None
        return [v.strip() for v in value.split(",") if v.strip()]
    if isinstance(value, Iterable):
        return list(value)
    return [value]


def select_scope(
    df: DataFrame,
    years=DEFAULT_YEARS,
    locations=None,
    session_type=DEFAULT_SESSION,
    year_col: str = "race_year",
    location_col: str = "race_location",
    session_col: str = "session_type",
) -> DataFrame:
    """Keep the rows of the requested years, locations and session type.

    The predicates are plain ``IN`` filters on the race columns, so they reach the scan.
    """
    out = df
    ys = scope_values(years)
    if ys is not None:
        out = out.where(F.col(year_col).isin([int(y) for y in ys]))
    locs = scope_values(locations)
    if locs is not None:
        out = out.where(F.col(location_col).isin(locs))
    sessions = scope_values(session_type)
    if sessions is not None:
        out = out.where(F.col(session_col).isin(sessions))
    return out


def attach_race_date(races: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up each race's date by year and exact location; NULL when the calendar lacks it.

    The calendar has one row per year and location, so a sprint and a race of one weekend
    share a date.  Spark chooses a broadcast only when the calendar's measured size allows.
    """
    cal = calendar.select("race_year", "race_location", "race_date").dropDuplicates(
        ["race_year", "race_location"]
    )
    return races.join(cal, ["race_year", "race_location"], "left")


def assign_race_id(races: DataFrame, years=DEFAULT_YEARS, locations=None) -> DataFrame:
    """Number distinct races from 0: by the requested year order, then the location list.

    Without a location list the order within a year is by location name, then session.
    Only one row per race takes part; each year's races are numbered in their own window
    and offset by the counts of the years before it.
    """
    ys = scope_values(years)
    locs = scope_values(locations)
    distinct = races.select(*RACE).distinct()
    year_pos: Column
    if ys is not None:
        year_pos = F.array_position(F.array(*[F.lit(int(y)) for y in ys]), F.col("race_year"))
    else:
        year_pos = F.col("race_year").cast("long")
    if locs is not None:
        loc_pos = F.array_position(F.array(*[F.lit(v) for v in locs]), F.col("race_location"))
    else:
        loc_pos = F.lit(0)
    keyed = distinct.withColumns({"_year_pos": year_pos, "_loc_pos": loc_pos})
    in_year = Window.partitionBy("_year_pos").orderBy("_loc_pos", "race_location", "session_type")
    keyed = keyed.withColumn("_n", F.row_number().over(in_year) - 1)
    per_year = keyed.groupBy("_year_pos").agg(F.count("*").alias("_count"))
    offsets = per_year.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_count").over(Window.orderBy("_year_pos").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return keyed.join(offsets, "_year_pos").select(
        *RACE, (F.col("_offset") + F.col("_n")).cast("int").alias("race_id")
    )


def complete_series(series: DataFrame, lap_series: DataFrame, weather: DataFrame) -> DataFrame:
    """Car series that have usable laps, in races that have usable weather.

    ``series`` and ``lap_series`` carry ``race keys + driver_code``; weather needs a time.
    """
    has_laps = lap_series.select(*SERIES).distinct()
    has_weather = weather.where(F.col("Time").isNotNull()).select(*RACE).distinct()
    return (
        series.select(*SERIES).distinct()
        .join(has_laps, SERIES, "left_semi")
        .join(has_weather, RACE, "left_semi")
    )


def trim_first_instant(samples: DataFrame, time_col: str = "SessionTime") -> DataFrame:
    """Drop every sample at its race's earliest time, taken across all the race's cars.

    The per-race minimum has one row per race and is sent to the samples: a join by race would
    gather each race in one task.
    """
    first = samples.groupBy(*RACE).agg(F.min(time_col).alias("_race_first"))
    return samples.join(F.broadcast(first), RACE).where(F.col(time_col) > F.col("_race_first")).drop("_race_first")
