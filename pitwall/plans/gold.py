"""Gold features: each silver sample as a target car with its neighbours, gaps, encoded
categories, weather, and social and radio enrichment.

Neighbours are found without a self-join.  Silver is partitioned once by race and exact
instant, and ordered by position inside it: a range frame of exactly one place before or
after a row collects every car one place ahead or behind (``adjacent_cars``), and a
``max``/``min`` of a (position, driver) struct over the open frames before or after it
finds the nearest car past gaps in positions (``nearest_cars``).  The cars at one instant
are bounded by the field, so no task holds more than one instant's field.

Enrichment tables (monthly social scores, per-race radio means, the category vocabulary)
are small aggregates joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE_KEYS
from pitwall.functions.columns import bool_as_int, round_half_even
from pitwall.plans import radio as radio_plan
from pitwall.plans import social as social_plan
from pitwall.plans import telemetry
from pitwall.session import materialize
from pitwall.sources.sinks import together, write_layer
from pitwall.sources.tables import read_table, scan_layer

RACE = list(RACE_KEYS)
SERIES = RACE + ["driver_code"]
INSTANT = RACE + ["session_time"]
GEARS = range(0, 9)
UNKNOWN = "Unknown"  # category value recorded for NULL
DEFAULT_SOCIAL_SCORE = 5.0  # social score used when a race has none

# Target-car columns of the feature table and the silver column each copies.
TARGET_COLUMNS: list[tuple[str, str]] = [
    ("target_x", "x"), ("target_y", "y"), ("target_z", "z"), ("target_speed", "speed"),
    ("target_gear", "gear"), ("target_brake", "brake"), ("target_pos", "position"),
    ("target_relative_distance", "relative_distance"), ("target_driver", "_lap_driver"),
    ("target_driver_number", "DriverNumber"), ("target_lap_number", "LapNumber"),
    ("target_tyre_life", "TyreLife"), ("target_compound", "Compound"), ("target_team", "Team"),
    ("track_status", "TrackStatus"), ("air_temp", "AirTemp"), ("humidity", "Humidity"),
    ("pressure", "Pressure"), ("track_temp", "TrackTemp"), ("wind_speed", "WindSpeed"),
    ("rainfall", "Rainfall"),
]
# Neighbour fields copied for the cars ahead and behind: suffix and silver column.
NEIGHBOUR_FIELDS: list[tuple[str, str]] = [
    ("", "driver_code"), ("_pos", "position"), ("_speed", "speed"), ("_gear", "gear"),
    ("_brake", "brake"), ("_distance", "relative_distance"), ("_lap_number", "LapNumber"),
    ("_tyre_life", "TyreLife"), ("_compound", "Compound"), ("_team", "Team"),
]
# Category features of the vocabulary: name and silver column.
CATEGORY_FEATURES: list[tuple[str, str]] = [
    ("track_status", "TrackStatus"), ("compound", "Compound"), ("team", "Team"),
]


# ---------------------------------------------------------------------------------------
# Operators on DataFrames
# ---------------------------------------------------------------------------------------


def target_view(silver: DataFrame, drivers: list[str] | None = None) -> DataFrame:
    """Silver rows of the chosen drivers renamed to the target-car columns.

    ``silver`` must carry the matched lap's driver as ``_lap_driver``.  ``rpm`` and ``drs``
    are not carried.
    """
    df = silver if drivers is None else silver.where(F.col("driver_code").isin(list(drivers)))
    return df.select(
        "seq", *RACE, "driver_code", "session_time", "race_date",
        *[F.col(src).alias(name) for name, src in TARGET_COLUMNS],
    )


def _instant_window(df: DataFrame) -> Window:
    """Rows of one race instant, by position.

    When the rows carry the time ``chunk`` they are partitioned by, it joins the keys:
    an instant lies in one chunk, so the groups are the same and the existing
    partitioning serves the window without another shuffle.
    """
    keys = [*RACE, "chunk", "session_time"] if "chunk" in df.columns else INSTANT
    return Window.partitionBy(*keys).orderBy("position")


def adjacent_cars(silver: DataFrame) -> DataFrame:
    """Every car exactly one place ahead and behind at the same instant, as a product.

    A row without a position gets one row with both sides NULL; a side without a car
    contributes one NULL.
    """
    car = F.when(
        F.col("position").isNotNull(),
        F.struct(F.col("seq").alias("s"), F.col("driver_code").alias("d"), F.col("relative_distance").alias("r")),
    )
    cols = [*INSTANT, "seq", "driver_code", "position", "relative_distance"]
    if "chunk" in silver.columns:
        cols.append("chunk")
    base = silver.select(*cols)
    w = _instant_window(base)
    has_pos = F.col("position").isNotNull()
    df = base.withColumns(
        {
            "_ahead": F.when(has_pos, F.collect_list(car).over(w.rangeBetween(-1, -1))),
            "_behind": F.when(has_pos, F.collect_list(car).over(w.rangeBetween(1, 1))),
        }
    )
    df = df.withColumn("_a", F.explode_outer("_ahead")).withColumn("_b", F.explode_outer("_behind"))
    return df.select(
        "seq", "driver_code", "position",
        F.col("_a.s").alias("ahead_seq"), F.col("_a.d").alias("ahead_driver"), F.col("_a.r").alias("ahead_distance"),
        F.col("_b.s").alias("behind_seq"), F.col("_b.d").alias("behind_driver"), F.col("_b.r").alias("behind_distance"),
    )


def _neighbour_struct() -> Column:
    fields = [F.col("position").alias("_p"), F.col("driver_code").alias("_d")]
    fields += [F.col(src).alias(f"f{i}") for i, (_, src) in enumerate(NEIGHBOUR_FIELDS)]
    return F.when(F.col("position").isNotNull(), F.struct(*fields))


def with_nearest_cars(silver: DataFrame) -> DataFrame:
    """Add the nearest car ahead (greatest lower position, then greatest driver code) and
    behind (least higher position, then least driver code) at the same instant.

    Rows without a position get NULL neighbours.
    """
    w = _instant_window(silver)
    nb = _neighbour_struct()
    has_pos = F.col("position").isNotNull()
    df = silver.withColumns(
        {
            "_ahead": F.when(has_pos, F.max(nb).over(w.rangeBetween(Window.unboundedPreceding, -1))),
            "_behind": F.when(has_pos, F.min(nb).over(w.rangeBetween(1, Window.unboundedFollowing))),
        }
    )
    cols = {}
    for side, prefix in (("_ahead", "driver_ahead"), ("_behind", "driver_behind")):
        for i, (suffix, _) in enumerate(NEIGHBOUR_FIELDS):
            cols[f"{prefix}{suffix}"] = F.col(side)[f"f{i}"]
    return df.withColumns(cols).drop("_ahead", "_behind")


NEAREST_COLUMNS = [f"{p}{s}" for p in ("driver_ahead", "driver_behind") for s, _ in NEIGHBOUR_FIELDS]


def neighbour_gaps(df: DataFrame, own_distance: str = "relative_distance") -> DataFrame:
    """Signed gaps to the nearest cars and 0/1 flags for whether each gap exists."""
    ahead = F.col("driver_ahead_distance") - F.col(own_distance)
    behind = F.col(own_distance) - F.col("driver_behind_distance")
    return df.withColumns(
        {
            "distance_ahead_target": ahead,
            "distance_target_behind": behind,
            "has_driver_ahead": ahead.isNotNull().cast("int"),
            "has_driver_behind": behind.isNotNull().cast("int"),
        }
    )


def category_vocabulary(silver: DataFrame) -> DataFrame:
    """The stored one-hot vocabulary: every (feature, value) of silver with its row count."""
    cols = [F.coalesce(F.col(src), F.lit(UNKNOWN)).alias(name) for name, src in CATEGORY_FEATURES]
    long = silver.select(*cols).unpivot([], [n for n, _ in CATEGORY_FEATURES], "feature", "value")
    counts = long.groupBy("feature", "value").agg(F.count("*").alias("rows"))
    return counts.select("feature", "value", F.concat_ws("_", "feature", "value").alias("column_name"), "rows")


def one_hot(df: DataFrame, source: str, prefix: str, values: list[str]) -> DataFrame:
    """0/1 columns ``{prefix}_{value}`` for a category column; NULL counts as ``Unknown``."""
    v = F.coalesce(F.col(source), F.lit(UNKNOWN))
    return df.withColumns({f"{prefix}_{x}": (v == F.lit(x)).cast("int") for x in values})


def one_hot_gears(df: DataFrame, source: str = "gear", prefix: str = "gear") -> DataFrame:
    """Nine 0/1 gear columns; a NULL gear gives all zeros."""
    g = F.col(source)
    return df.withColumns({f"{prefix}_{i}": F.coalesce((g == F.lit(i)).cast("int"), F.lit(0)) for i in GEARS})


def wind_encoding(df: DataFrame, source: str = "WindDirection") -> DataFrame:
    """Sine and cosine of the wind direction in degrees (NULL stays NULL)."""
    rad = F.radians(F.col(source))
    return df.withColumns({"wind_direction_sin": F.sin(rad), "wind_direction_cos": F.cos(rad)})


def silver_series(silver: DataFrame) -> DataFrame:
    """Distinct race-driver series of silver with their race date."""
    return silver.groupBy(*SERIES).agg(F.max("race_date").alias("race_date"))


def attach_radio_means(series: DataFrame, means: DataFrame) -> DataFrame:
    """Add each series' race radio means and ``radio_data_available`` (exact race-name match)."""
    m = means.select(
        F.col("driver_abb").alias("_abb"), F.col("year").alias("_year"), F.col("grand_prix_name").alias("_gp"),
        *[c for c in means.columns if c.startswith("radio_")],
    )
    cond = (
        (F.upper(F.col("driver_code")) == F.col("_abb"))
        & (F.col("race_year") == F.col("_year"))
        & (F.col("race_location") == F.col("_gp"))
    )
    out = series.join(m, cond, "left")
    return out.withColumn("radio_data_available", F.col("_abb").isNotNull().cast("int")).drop("_abb", "_year", "_gp")


def coverage(silver_enriched: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Matched rows, total and percentage for the social and radio enrichment and for transcripts."""
    rows = silver_enriched.agg(
        F.count_if(F.col("social_life_score").isNotNull()).alias("social"),
        F.count_if(F.col("radio_data_available") == 1).alias("radio"),
        F.count("*").alias("total"),
    )
    social = rows.select(F.lit("social").alias("enrichment"), F.col("social").alias("matched"), "total")
    radio = rows.select(F.lit("radio").alias("enrichment"), F.col("radio").alias("matched"), "total")
    trans = transcripts.select(
        F.lit("transcripts").alias("enrichment"), F.col("kept").alias("matched"), "total"
    )
    both = social.unionByName(radio).unionByName(trans)
    return both.select("enrichment", "matched", "total", _percentage().alias("pct"))


def _percentage() -> Column:
    return F.when(F.col("total") > 0, round_half_even(F.col("matched") * 100.0 / F.col("total"), 2))


# What gold rows can match: the count's name and the gold column that is NULL without a match.
MATCHES = {
    "lap_rows": "target_lap_number", "weather_rows": "weather_time", "ahead_rows": "driver_ahead",
    "behind_rows": "driver_behind", "social_rows": "social_life_score",
}
MATCH_FIELDS = (
    "race_year int, race_location string, session_type string, driver_code string, target_lap_number double, "
    "weather_time long, driver_ahead string, driver_behind string, social_life_score double, radio_data_available int"
)


def match_report(gold: DataFrame) -> DataFrame:
    """Per race and driver: the gold rows, and how many of them found a lap, weather, neighbours and enrichment."""
    found = [F.count(column).alias(name) for name, column in MATCHES.items()]
    radio = F.count_if(F.col("radio_data_available") == 1)
    return gold.groupBy(*SERIES).agg(F.count("*").alias("gold_rows"), *found, radio.alias("radio_rows"))


def matched_shares(report: DataFrame) -> DataFrame:
    """Matched rows, total and percentage of the social and radio enrichment, over a whole match report."""
    sums = {"total": "gold_rows", "social": "social_rows", "radio": "radio_rows"}
    totals = report.agg(*[F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in sums.items()])
    long = totals.unpivot("total", ["social", "radio"], "enrichment", "matched")
    return long.select("enrichment", "matched", "total", _percentage().alias("pct"))


def gold_features(
    silver: DataFrame,
    monthly: DataFrame,
    radio_means: DataFrame,
    vocabulary: dict[str, list[str]],
    drivers: list[str] | None = None,
    by_series: bool = False,
) -> DataFrame:
    """The wide feature table: target car, nearest neighbours, gaps, encodings and enrichment.

    Neighbours are found over all cars; only the chosen drivers' rows are kept after that.
    ``vocabulary`` maps each category feature to its stored values.  ``by_series`` brings the
    rows of a race and driver together, as :func:`write_gold` stores them, before the many
    encoded columns are added to them.
    """
    with_nb = neighbour_gaps(with_nearest_cars(silver))
    if drivers is not None:
        with_nb = with_nb.where(F.col("driver_code").isin(list(drivers)))
    df = with_nb.select(
        "seq", *RACE, "driver_code", "session_time", "race_date", "race_id",
        *[F.col(src).alias(name) for name, src in TARGET_COLUMNS],
        *NEAREST_COLUMNS, "distance_ahead_target", "distance_target_behind", "has_driver_ahead",
        "has_driver_behind", "WindDirection", F.col("_weather_time").alias("weather_time"),
    )
    df = df.drop("driver_ahead_distance", "driver_behind_distance")
    if by_series:
        df = together(df, SERIES)
    df = df.withColumns(
        {
            "target_brake": bool_as_int("target_brake"),
            "driver_ahead_brake": bool_as_int("driver_ahead_brake"),
            "driver_behind_brake": bool_as_int("driver_behind_brake"),
            "rainfall": bool_as_int("rainfall"),
        }
    )
    for name, values in vocabulary.items():
        if name == "track_status":
            df = one_hot(df, "track_status", "track_status", values)
        else:
            for who in ("target", "driver_ahead", "driver_behind"):
                df = one_hot(df, f"{who}_{name}", f"{who}_{name}", values)
    for who in ("target", "driver_ahead", "driver_behind"):
        df = one_hot_gears(df, f"{who}_gear", f"{who}_gear")
    df = wind_encoding(df).drop("WindDirection")
    enrich = attach_radio_means(social_plan.attach_social(silver_series(silver), monthly), radio_means)
    # Stored, its few rows have a measured size: Spark then sends them to the wide rows, not these around.
    return df.join(materialize(enrich.drop("race_date"), "series-enrichment"), SERIES, "left")


def write_gold(gold: DataFrame, path: str, by_series: bool = False) -> None:
    """Write the feature table partitioned by race and driver; a rerun replaces only what it writes.

    ``by_series`` says that :func:`gold_features` has brought the rows together already.
    """
    write_layer(gold, path, SERIES, is_together=by_series)


def stored_vocabulary(silver: DataFrame, path: str) -> dict[str, list[str]]:
    """The vocabulary stored at ``path``; the first run makes and stores it.

    Later runs over other races so get the same gold columns.  A value that it lacks gives zeros in
    every column; for new values, store a new vocabulary elsewhere and build gold again.
    """
    spark = silver.sparkSession
    schema = "feature string, value string, column_name string, rows long"
    stored = scan_layer(spark, path, schema)
    if stored.isEmpty():
        category_vocabulary(silver).write.mode("overwrite").parquet(path)
        stored = scan_layer(spark, path, schema)
    return vocabulary_values(stored)


def vocabulary_values(vocab: DataFrame) -> dict[str, list[str]]:
    """The stored vocabulary as lists of values per feature (a small metadata table)."""
    rows = vocab.select("feature", "value").orderBy("feature", "value").collect()
    out: dict[str, list[str]] = {name: [] for name, _ in CATEGORY_FEATURES}
    for r in rows:
        out[r["feature"]].append(r["value"])
    return out


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.silver_from_tables(spark, root, keep_lap_driver=True, staged=True, keep_chunk=True)


def target_view_query(spark: SparkSession, root: str) -> DataFrame:
    return target_view(_silver(spark, root))


def adjacent_cars_query(spark: SparkSession, root: str) -> DataFrame:
    return adjacent_cars(_silver(spark, root))


def nearest_cars_query(spark: SparkSession, root: str) -> DataFrame:
    return with_nearest_cars(_silver(spark, root)).select("seq", *NEAREST_COLUMNS)


def neighbour_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    df = neighbour_gaps(with_nearest_cars(_silver(spark, root)))
    return df.select("seq", "distance_ahead_target", "distance_target_behind", "has_driver_ahead", "has_driver_behind")


def category_vocabulary_query(spark: SparkSession, root: str) -> DataFrame:
    return category_vocabulary(_silver(spark, root))


def one_hot_gears_query(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_gears(_silver(spark, root)).select("seq", *[f"gear_{i}" for i in GEARS])


def wind_direction_encoding(spark: SparkSession, root: str) -> DataFrame:
    wx = read_table(spark, root, "weather_samples")
    return wind_encoding(wx).select(
        *RACE, "Time", "WindDirection", "wind_direction_sin", "wind_direction_cos",
        bool_as_int("Rainfall").alias("rainfall"),
    )


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return social_plan.monthly_from_tables(spark, root)


def _radio_means(spark: SparkSession, root: str) -> DataFrame:
    return radio_plan.race_means(radio_plan._events(spark, root))


def attach_social_score(spark: SparkSession, root: str) -> DataFrame:
    series = silver_series(_silver(spark, root))
    return social_plan.attach_social(series, _monthly(spark, root)).select(*SERIES, "race_date", "social_life_score")


def attach_radio_means_query(spark: SparkSession, root: str) -> DataFrame:
    series = silver_series(_silver(spark, root))
    out = attach_radio_means(series, _radio_means(spark, root))
    return out.select(*SERIES, "radio_confidence", "radio_event_count", "radio_data_available")


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    series = attach_radio_means(social_plan.attach_social(silver_series(silver), _monthly(spark, root)),
                                _radio_means(spark, root))
    per_row = silver.select(*SERIES).join(series, SERIES, "left")
    transcripts = radio_plan.transcript_counts(read_table(spark, root, "radio_messages"))
    return coverage(per_row, transcripts)


def race_social_score(spark: SparkSession, root: str) -> DataFrame:
    """Social score per driver's race for the model (the race's monthly score, else 5.0)."""
    silver = _silver(spark, root)
    first = silver.groupBy(*SERIES).agg(
        F.min_by(F.col("race_date"), F.struct("session_time", "seq")).alias("race_date")
    )
    scored = social_plan.attach_social(first, _monthly(spark, root))
    return scored.select(
        *SERIES, F.coalesce(F.col("social_life_score"), F.lit(DEFAULT_SOCIAL_SCORE)).alias("social_score")
    )


def build_gold_features(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    vocab = vocabulary_values(category_vocabulary(silver))
    return gold_features(silver, _monthly(spark, root), _radio_means(spark, root), vocab)
