"""Path-keyed bronze scans, layer and JSON scans, unions and duration conversions."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_seconds, duration_text_seconds, interval_seconds
from pitwall.sources.tables import scan_bronze, scan_json, scan_layer, union_frames


def test_scan_bronze_layout(spark):
    root = tempfile.mkdtemp(prefix="pitwall-bronze-")
    # made-up bronze files in the per-driver folder layout
    for loc, drv, n in [("São Paulo", "AAA", 3), ("Monza", "BBB", 2)]:
        folder = os.path.join(root, "2024", loc, "R", drv)
        os.makedirs(folder)
        pd.DataFrame({"SessionTime": list(range(n)), "Speed": [1.0] * n}).to_parquet(
            os.path.join(folder, f"{drv}_telemetry.parquet"), index=False)
        pd.DataFrame({"Time": [0], "AirTemp": [20.0]}).to_parquet(
            os.path.join(root, "2024", loc, "R", "weather.parquet"), index=False)
    tel = scan_bronze(spark, root, "telemetry")
    got = sorted(tuple(r) for r in tel.groupBy("race_year", "race_location", "session_type", "driver_code").count().collect())
    assert got == [(2024, "Monza", "R", "BBB", 2), (2024, "São Paulo", "R", "AAA", 3)]
    wx = scan_bronze(spark, root, "weather")
    assert sorted(r["race_location"] for r in wx.collect()) == ["Monza", "São Paulo"]
    assert "driver_code" not in wx.columns


def test_scan_layer_and_json(spark):
    base = tempfile.mkdtemp(prefix="pitwall-layer-")
    df = spark.createDataFrame([(2024, "A", 1.0)], "race_year int, race_location string, v double")
    df.write.partitionBy("race_year", "race_location").parquet(f"{base}/silver")
    back = scan_layer(spark, f"{base}/silver")
    assert sorted(back.columns) == ["race_location", "race_year", "v"]
    with open(f"{base}/doc.json", "w") as fh:
        json.dump([{"fullName": "A", "latestPosts": [{"timestamp": "2024-01-01T00:00:00Z"}]}], fh, indent=2)
    prof = scan_json(spark, f"{base}/doc.json", "fullName string, latestPosts array<struct<timestamp:string>>")
    assert prof.first()["latestPosts"][0]["timestamp"] == "2024-01-01T00:00:00Z"


def test_union_frames(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    rows = sorted(tuple(r) for r in union_frames([a, b]).collect())
    assert rows == [(1, "x", None), (2, None, 3.0)]


def test_durations(spark):
    df = spark.createDataFrame([(1_500_000, "0 days 00:01:02.500000", "1:02:03")], "us long, text string, bad string")
    row = df.select(
        duration_seconds("us").alias("a"), duration_seconds(F.col("us") * 1000, "ns").alias("b"),
        duration_text_seconds("text").alias("c"), duration_text_seconds(F.lit("x")).alias("d"),
        interval_seconds(F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1), F.lit(2.5))).alias("e"),
    ).first()
    assert row["a"] == pytest.approx(1.5) and row["b"] == pytest.approx(1.5)
    assert row["c"] == pytest.approx(62.5) and row["d"] is None and row["e"] == pytest.approx(62.5)
