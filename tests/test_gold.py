"""Gold features: neighbour search, gaps and encodings checked by DuckDB over a stored silver."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.plans import gold as G
from pitwall.plans import telemetry
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def stored_silver(request, spark):
    root = data_dir(request.param)
    silver = telemetry.silver_from_tables(spark, root, keep_lap_driver=True)
    path = tempfile.mkdtemp(prefix="pitwall-silver-") + "/silver"
    silver.write.parquet(path)
    return root, spark.read.parquet(path), path


def _duck(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW silver AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


NEAREST_SQL = """
SELECT t.seq,
  (SELECT a.driver_code FROM silver a WHERE a.race_year = t.race_year AND a.race_location = t.race_location
     AND a.session_type = t.session_type AND a.session_time = t.session_time AND a.position < t.position
     ORDER BY a.position DESC, a.driver_code DESC LIMIT 1) AS driver_ahead,
  (SELECT a.position FROM silver a WHERE a.race_year = t.race_year AND a.race_location = t.race_location
     AND a.session_type = t.session_type AND a.session_time = t.session_time AND a.position < t.position
     ORDER BY a.position DESC, a.driver_code DESC LIMIT 1) AS driver_ahead_pos,
  (SELECT b.driver_code FROM silver b WHERE b.race_year = t.race_year AND b.race_location = t.race_location
     AND b.session_type = t.session_type AND b.session_time = t.session_time AND b.position > t.position
     ORDER BY b.position, b.driver_code LIMIT 1) AS driver_behind,
  (SELECT b.position FROM silver b WHERE b.race_year = t.race_year AND b.race_location = t.race_location
     AND b.session_type = t.session_type AND b.session_time = t.session_time AND b.position > t.position
     ORDER BY b.position, b.driver_code LIMIT 1) AS driver_behind_pos
FROM silver t
"""

ADJACENT_SQL = """
SELECT t.seq, t.driver_code, t.position, a.seq AS ahead_seq, a.driver_code AS ahead_driver,
       b.seq AS behind_seq, b.driver_code AS behind_driver
FROM silver t
LEFT JOIN silver a ON a.race_year = t.race_year AND a.race_location = t.race_location
  AND a.session_type = t.session_type AND a.session_time = t.session_time AND a.position = t.position - 1
LEFT JOIN silver b ON b.race_year = t.race_year AND b.race_location = t.race_location
  AND b.session_type = t.session_type AND b.session_time = t.session_time AND b.position = t.position + 1
"""


def test_nearest_cars(spark, stored_silver):
    _, silver, path = stored_silver
    actual = G.with_nearest_cars(silver).toPandas()
    expected = _duck(path).execute(NEAREST_SQL).df()
    assert_same_rows(actual, expected)


def test_adjacent_cars(spark, stored_silver):
    _, silver, path = stored_silver
    actual = G.adjacent_cars(silver).toPandas()
    expected = _duck(path).execute(ADJACENT_SQL).df()
    assert_same_rows(actual, expected)


def test_gaps_and_gears(spark, stored_silver):
    _, silver, _ = stored_silver
    df = G.one_hot_gears(G.neighbour_gaps(G.with_nearest_cars(silver))).toPandas()
    ahead = df["driver_ahead_distance"] - df["relative_distance"]
    assert ((df["has_driver_ahead"] == 1) == ahead.notna()).all()
    assert (df["distance_ahead_target"].fillna(-1e9) == ahead.fillna(-1e9)).all()
    gears = df[[f"gear_{i}" for i in range(9)]].sum(axis=1)
    assert (gears == df["gear"].notna().astype(int)).all()


def test_vocabulary_counts(spark, stored_silver):
    _, silver, path = stored_silver
    got = G.category_vocabulary(silver).toPandas()
    sql = """
      SELECT 'compound' AS feature, coalesce(Compound, 'Unknown') AS value, count(*) AS rows FROM silver GROUP BY 2
      UNION ALL SELECT 'team', coalesce(Team, 'Unknown'), count(*) FROM silver GROUP BY 2
      UNION ALL SELECT 'track_status', coalesce(TrackStatus, 'Unknown'), count(*) FROM silver GROUP BY 2
    """
    assert_same_rows(got, _duck(path).execute(sql).df())


def test_gold_is_one_row_per_silver_row(spark, stored_silver):
    root, silver, _ = stored_silver
    vocab = G.vocabulary_values(G.category_vocabulary(silver))
    gold = G.gold_features(silver, G._monthly(spark, root), G._radio_means(spark, root), vocab)
    assert gold.count() == silver.count()
    assert gold.select("seq").distinct().count() == silver.count()
    for v in vocab["compound"]:
        assert f"target_compound_{v}" in gold.columns and f"driver_ahead_compound_{v}" in gold.columns


def test_neighbour_ties_example(spark):
    rows = [(1, "A", 1), (2, "B", 1), (3, "C", 2), (4, "D", 3), (5, "E", 3), (6, "F", None), (7, "G", 5)]
    silver = spark.createDataFrame(
        [(s, d, p, float(s)) for s, d, p in rows], "seq long, driver_code string, position int, relative_distance double"
    ).withColumns({"race_year": F.lit(2024), "race_location": F.lit("X"), "session_type": F.lit("R"),
                   "session_time": F.lit(1.0)})
    adj = G.adjacent_cars(silver).where("seq = 3").count()
    assert adj == 4
    near = {r["seq"]: r for r in G.with_nearest_cars(silver.withColumns(
        {c: F.lit(None) for c in ["speed", "gear", "brake", "LapNumber", "TyreLife", "Compound", "Team"]})).collect()}
    assert near[3]["driver_ahead"] == "B" and near[3]["driver_behind"] == "D"
    assert near[7]["driver_ahead"] == "E" and near[7]["driver_behind"] is None
    assert near[6]["driver_ahead"] is None and near[6]["driver_behind"] is None
