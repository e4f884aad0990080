"""Social jobs: scraped profiles to a monthly life score per driver, and its nested report.

Posts are exploded from their profiles; names resolve to driver codes through the
roster's aliases; captions are scored against a word lexicon with negators and
intensifiers; per-post life scores are averaged per year, month and driver.

Captions are scored where they lie, without a shuffle: each executor gets the lexicon once, as
an index from word to weight, so the time per caption depends on its length alone.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import ascii_only, iso_instant, life_score, local_date_part, mean_half_even
from pitwall.sources.sinks import write_layer, write_text_document
from pitwall.sources.tables import read_table

NEGATION = -0.5  # factor a preceding negator applies to a word's weight
TOKEN = r"[a-z]+"  # a token is a maximal run of ASCII letters of the lower-cased caption


# ---------------------------------------------------------------------------------------
# Operators on DataFrames
# ---------------------------------------------------------------------------------------


def explode_posts(profiles: DataFrame) -> DataFrame:
    """One row per post; posts without a timestamp are dropped, caption and likes defaulted."""
    posts = profiles.select("fullName", F.inline(F.col("latestPosts")))
    return posts.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != "")).select(
        "fullName",
        "timestamp",
        F.coalesce(F.col("caption"), F.lit("")).alias("caption"),
        F.coalesce(F.col("likesCount"), F.lit(0)).cast("long").alias("likes"),
    )


def post_counts(profiles: DataFrame) -> DataFrame:
    """One row: posts seen, dropped for a missing timestamp or an unparseable one, and defaults used."""
    posts = profiles.select("fullName", F.inline(F.col("latestPosts")))
    ts = F.col("timestamp")
    missing = ts.isNull() | (ts == "")
    return posts.agg(
        F.count("*").alias("posts"),
        F.count_if(missing).alias("dropped_no_timestamp"),
        F.count_if(~missing & iso_instant(ts).isNull()).alias("dropped_bad_timestamp"),
        F.count_if(~missing & F.col("caption").isNull()).alias("defaulted_caption"),
        F.count_if(~missing & F.col("likesCount").isNull()).alias("defaulted_likes"),
        F.count_if(F.col("fullName").isNull()).alias("null_names"),
    )


def alias_codes(roster: DataFrame) -> DataFrame:
    """Lower-case alias to driver code (the least code, should an alias repeat)."""
    return (
        roster.select("driver_code", F.explode("aliases").alias("alias"))
        .groupBy("alias")
        .agg(F.min("driver_code").alias("driver_abb"))
    )


def resolve_alias(df: DataFrame, roster: DataFrame, name_col: str = "fullName") -> DataFrame:
    """Keep rows whose lower-cased name is a roster alias; add its ``driver_abb``."""
    return df.join(alias_codes(roster), F.lower(F.col(name_col)) == F.col("alias"), "inner").drop("alias")


def caption_score(caption: str | None, lexicon: dict[str, tuple[str, float]]) -> float:
    """Polarity in [-1, 1] of a caption: the mean weight of its lexicon words, 0 without one.

    A word's weight is multiplied by a directly preceding intensifier's weight, and by
    ``NEGATION`` when a negator precedes it directly or just before such an intensifier.
    """
    total, count = 0.0, 0
    nothing = (None, None)
    earlier, before = nothing, nothing
    for token in re.findall(TOKEN, (caption or "").lower()):
        kind, weight = word = lexicon.get(token, nothing)
        if kind == "word":
            strong = before[0] == "intensifier"
            negated = (earlier if strong else before)[0] == "negator"
            total += weight * (before[1] if strong else 1.0) * (NEGATION if negated else 1.0)
            count += 1
        earlier, before = before, word
    return max(-1.0, min(1.0, total / count)) if count else 0.0


def polarity(lexicon: DataFrame, caption: Column) -> Column:
    """:func:`caption_score` of a column; lexicon entries without a weight count as unknown words.

    The lexicon, a list of words that people keep, is read here and sent to each executor once.
    """
    rows = lexicon.where("weight is not null").dropDuplicates(["token"]).select("token", "kind", "weight").collect()
    index = lexicon.sparkSession.sparkContext.broadcast({token: (kind, weight) for token, kind, weight in rows})

    @F.pandas_udf("double")
    def score(captions: pd.Series) -> pd.Series:
        return pd.Series([caption_score(text, index.value) for text in captions], dtype="float64")

    return score(caption)


def caption_polarity(captions: DataFrame, lexicon: DataFrame, caption_col: str = "clean_caption") -> DataFrame:
    """``caption_col`` and ``polarity`` of each distinct caption."""
    distinct = captions.select(caption_col).distinct()
    return distinct.withColumn("polarity", polarity(lexicon, F.col(caption_col)))


def scored_posts(profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts with ``clean_caption``, ``polarity`` and the rounded per-post ``life_score``."""
    posts = explode_posts(profiles).withColumn("clean_caption", ascii_only("caption"))
    posts = posts.withColumn("polarity", polarity(lexicon, F.col("clean_caption")))
    return posts.withColumn("life_score", life_score("polarity", "likes"))


def monthly_scores(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Per year, month (of the post's own local date) and driver: mean rounded post score, rounded."""
    dated = posts.withColumns(
        {"year": local_date_part("timestamp", "year"), "month": local_date_part("timestamp", "month")}
    ).where(F.col("year").isNotNull())
    resolved = resolve_alias(dated, roster)
    return resolved.groupBy("year", "month", "driver_abb").agg(
        mean_half_even("life_score", 1).alias("life_score"),
        F.count("*").alias("posts"),
    )


def score_report(monthly: DataFrame) -> DataFrame:
    """One row with the nested JSON document: year, then month, then driver, with a status.

    Scores are nested per (year, month) first; only the last single-row step sees the
    whole document, whose size is years x months x drivers.
    """
    per_month = monthly.groupBy("year", "month").agg(
        F.map_from_entries(F.collect_list(F.struct("driver_abb", "life_score"))).alias("drivers")
    )
    per_year = per_month.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month").cast("string"), "drivers"))).alias("months")
    )
    doc = per_year.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), "months"))).alias("years")
    )
    body = F.to_json(F.col("years"))
    text = F.when(F.size("years") == 0, F.lit('{"Status":"Success"}')).otherwise(
        F.concat(F.lit('{"Status":"Success",'), F.substring(body, 2, F.length(body).cast("int")))
    )
    return doc.select(text.alias("report"))


def unnest_report(reports: DataFrame, report_col: str = "report") -> DataFrame:
    """Rows of (year, month, driver_abb, life_score) from nested score documents.

    Top-level keys other than ``Status`` whose value is an object are years, month keys
    whose value is an object are months, and the driver keys inside hold scores.  Keys
    whose value is not an object give nothing.
    """
    top = reports.select(F.explode(F.from_json(F.col(report_col), "map<string,string>")).alias("y", "ytext"))
    years = top.where(F.col("y") != "Status").select(
        "y", F.explode(F.from_json(F.col("ytext"), "map<string,string>")).alias("m", "mtext")
    )
    leaves = years.select(
        "y", "m", F.explode(F.from_json(F.col("mtext"), "map<string,double>")).alias("driver_abb", "life_score")
    )
    return leaves.select(
        F.col("y").try_cast("int").alias("year"),
        F.col("m").try_cast("int").alias("month"),
        "driver_abb",
        "life_score",
    )


def attach_social(series: DataFrame, monthly: DataFrame, date_col: str = "race_date") -> DataFrame:
    """Add ``social_life_score``: the driver's score for the month of the race date."""
    scores = monthly.select(
        F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("driver_abb").alias("_abb"),
        F.col("life_score").alias("social_life_score"),
    )
    cond = (
        (F.year(F.col(date_col)) == F.col("_y"))
        & (F.month(F.col(date_col)) == F.col("_m"))
        & (F.upper(F.col("driver_code")) == F.col("_abb"))
    )
    return series.join(scores, cond, "left").drop("_y", "_m", "_abb")


def write_social(monthly: DataFrame, path: str, report_path: str | None = None) -> None:
    """Write the monthly score table by year, and optionally the nested report document."""
    write_layer(monthly, path, ["year"])
    if report_path is not None:
        write_text_document(score_report(monthly), "report", report_path)


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "social_profiles")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scored_posts(_profiles(spark, root), read_table(spark, root, "sentiment_lexicon"))


def monthly_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_scores(_scored(spark, root), read_table(spark, root, "driver_roster"))


def explode_posts_query(spark: SparkSession, root: str) -> DataFrame:
    return explode_posts(_profiles(spark, root))


def resolve_profile_alias(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolve_alias(_profiles(spark, root), read_table(spark, root, "driver_roster"))
    return resolved.select("fullName", "driver_abb")


def caption_ascii_clean(spark: SparkSession, root: str) -> DataFrame:
    posts = explode_posts(_profiles(spark, root))
    return posts.select("fullName", "timestamp", "caption", ascii_only("caption").alias("clean_caption"))


def caption_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("fullName", "timestamp", "caption", "polarity")


def life_scores(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("fullName", "timestamp", "likes", "polarity", "life_score")


def social_monthly_scores(spark: SparkSession, root: str) -> DataFrame:
    return monthly_from_tables(spark, root).drop("posts")


def social_score_report(spark: SparkSession, root: str) -> DataFrame:
    return score_report(monthly_from_tables(spark, root))


def unnest_social_report(spark: SparkSession, root: str) -> DataFrame:
    return unnest_report(social_score_report(spark, root))


def build_social_scores(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scores with their post counts (write with :func:`write_social`)."""
    return monthly_from_tables(spark, root)
