"""Input rows that the jobs cannot use, set aside whole and counted by source and reason.

Each source gives its rows a ``reason``, the first that applies, or NULL for a usable row.
Rejected rows are stored under ``{store}/{source}``, one partition per reason, so a loss
can be looked into before it shows as a gap in the layers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import iso_instant, strip_text
from pitwall.plans.radio import RADIO_YEARS
from pitwall.plans.social import alias_codes
from pitwall.session import new_checkpoint_location
from pitwall.sources.tables import read_table
from pitwall.streaming.live import decode_timing_lines

# The reasons of each source, in the order in which they are tried.
REASONS: dict[str, list[str]] = {
    "car_telemetry": ["no_time"],
    "lap_times": ["no_lap_number", "no_start_time"],
    "radio_messages": ["blank_transcript", "bad_date", "other_year"],
    "social_posts": ["unknown_name", "no_timestamp", "bad_timestamp"],
    "timing_feed": ["no_update"],
}


def _with_reason(df: DataFrame, source: str, *tests: Column) -> DataFrame:
    """Add ``reason``: that of the first of ``tests`` that holds, in the order of ``REASONS``."""
    tried = [F.when(test, F.lit(reason)) for reason, test in zip(REASONS[source], tests, strict=True)]
    return df.withColumn("reason", F.coalesce(*tried))


def telemetry_reasons(telemetry: DataFrame) -> DataFrame:
    return _with_reason(telemetry, "car_telemetry", F.col("SessionTime").isNull())


def lap_reasons(laps: DataFrame) -> DataFrame:
    return _with_reason(laps, "lap_times", F.col("LapNumber").isNull(), F.col("LapStartTime").isNull())


def radio_reasons(messages: DataFrame, years=RADIO_YEARS) -> DataFrame:
    text = strip_text(F.coalesce(F.col("transcript"), F.lit("")))
    time = iso_instant("date")
    return _with_reason(messages, "radio_messages", text == "", time.isNull(), ~F.year(time).isin(list(years)))


def post_reasons(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per post of every profile, with its reason."""
    posts = profiles.select("fullName", F.inline("latestPosts"))
    known = posts.join(alias_codes(roster), F.lower("fullName") == F.col("alias"), "left")
    time = F.col("timestamp")
    marked = _with_reason(
        known, "social_posts", F.col("driver_abb").isNull(), time.isNull() | (time == ""), iso_instant(time).isNull()
    )
    return marked.drop("alias", "driver_abb")


def timing_reasons(feed: DataFrame) -> DataFrame:
    decoded = feed.withColumn("_updates", F.coalesce(F.size(decode_timing_lines("line")), F.lit(0)))
    return _with_reason(decoded, "timing_feed", F.col("_updates") <= 0).drop("_updates")


def set_aside(rows: DataFrame, source: str, store: str) -> DataFrame:
    """Store the rejected rows of one source and count them; one row per reason, zeros included."""
    path = f"{store}/{source}"
    rejected = rows.where(F.col("reason").isNotNull()).withColumn("source", F.lit(source))
    rejected.write.partitionBy("reason").parquet(path)
    stored = rows.sparkSession.read.schema(rejected.schema).parquet(path)
    counts = stored.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REASONS[source]])
    both = counts.unionByName(rows.agg(F.count("*").alias("total")), allowMissingColumns=True)
    one = both.agg(*[F.max(c).alias(c) for c in both.columns])
    long = one.unpivot(["total"], REASONS[source], "reason", "rejected")
    return long.select(F.lit(source).alias("source"), "reason", "rejected", "total")


def rejected_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Store every unusable input row, and count them per source and reason."""
    names = ("car_telemetry", "lap_times", "radio_messages", "social_profiles", "driver_roster", "timing_feed")
    telemetry, laps, messages, profiles, roster, feed = (read_table(spark, root, name) for name in names)
    marked = {
        "car_telemetry": telemetry_reasons(telemetry),
        "lap_times": lap_reasons(laps),
        "radio_messages": radio_reasons(messages),
        "social_posts": post_reasons(profiles, roster),
        "timing_feed": timing_reasons(feed),
    }
    store = new_checkpoint_location(spark, "rejected-inputs")
    return reduce(DataFrame.unionByName, [set_aside(rows, source, store) for source, rows in marked.items()])
