"""Telemetry queries against their reference SQL on the shared test tables."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators import series as S
from pitwall.operators.race import trim_first_instant
from pitwall.plans import telemetry as T
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]

CASES = [
    ("cumulative_distance", T.cumulative_distance),
    ("repair_gear", T.repair_gear),
    ("running_position", T.running_position),
    ("lap_asof_join", T.lap_asof_join),
    ("weather_nearest_join", T.weather_nearest_join),
    ("complete_sessions", T.complete_sessions),
    ("attach_race_date", T.attach_race_date),
    ("trim_first_instant", T.trim_first_instant),
    ("location_slug", T.location_slugs),
    ("assign_race_id", T.assign_race_id),
    ("build_bronze_telemetry", T.build_bronze_telemetry),
    ("build_silver_telemetry", T.build_silver_telemetry),
    ("lap_pace_summary", T.lap_pace_summary),
]


def _band_samples(spark):
    from pyspark.sql import functions as F

    rows = [(1, "A", 0, 100.0), (2, "A", 1_000_000, 110.0), (3, "B", 0, 50.0), (4, "B", 1_000_000, 60.0)]
    df = spark.createDataFrame(rows, "seq long, driver_code string, SessionTime long, relative_distance double")
    return df.withColumns(
        {"race_year": F.lit(2024), "race_location": F.lit("X"), "session_type": F.lit("R"), "chunk": F.lit(0).cast("long")}
    )


def test_position_band_example(spark):
    from pitwall.operators import series as S

    got = {r["seq"]: r["position"] for r in S.running_position(_band_samples(spark)).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 2}


def test_position_without_own_samples(spark):
    from pitwall.operators import series as S

    got = {r["seq"]: r["position"] for r in S.running_position(_band_samples(spark), include_self=False).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2}


def test_distance_and_position_of_cars_that_stop_at_chunk_edges(spark):
    """Cars that now move, now stand over a minute's edge, against a plain walk along each car."""
    import math
    import random

    from pitwall.operators import series as S

    draw, rows, cars = random.Random(3), [], [f"C{i:02}" for i in range(12)]
    for car in cars:
        x = t = 0
        moving = True
        while t < 240_000_000:
            if draw.random() < 0.08:
                moving = not moving
            x += draw.uniform(5, 70) if moving else 0
            rows.append((len(rows), 2024, "X", "R", car, t, x, x / 3, 1.0, 3))
            t += draw.choice([700_000, 1_000_000, 1_000_000, 1_090_000])
    df = spark.createDataFrame(
        rows,
        "seq long, race_year int, race_location string, session_type string, driver_code string, "
        "SessionTime long, X double, Y double, Z double, nGear int",
    )
    got = S.running_position(S.distance_and_gear(S.usable_samples(df))).collect()
    got = {r["seq"]: (r["relative_distance"], r["position"]) for r in got}
    walked, total, last = {}, 0, None
    for seq, *_, car, t, x, y, _z, _gear in rows:
        total = 0 if last is None or last[0] != car else total + round(math.dist((x, y), last[1:]) * 1e9)
        last = (car, x, y)
        walked[seq] = (car, t, total)
    assert len(got) == len(rows)
    for seq, (_, t, d) in walked.items():
        near = {}
        for car, u, e in walked.values():
            if abs(u - t) <= 1_000_000:
                near[car] = max(near.get(car, 0), e)
        assert math.isclose(got[seq][0], d / 1e9, abs_tol=1e-6)
        assert got[seq][1] == 1 + sum(e > d for e in near.values()), seq


def test_skipped_races_reasons(spark):
    tel = spark.createDataFrame(
        [(1, 2024, "A", "R", "X", 0), (2, 2024, "B", "R", "X", 0), (3, 2024, "C", "R", "X", 0)],
        "seq long, race_year int, race_location string, session_type string, driver_code string, SessionTime long",
    )
    laps = spark.createDataFrame(
        [(2024, "A", "R", "X", 1.0, 0), (2024, "B", "R", "X", 1.0, 0)],
        "race_year int, race_location string, session_type string, Driver string, LapNumber double, LapStartTime long",
    )
    wx = spark.createDataFrame(
        [(2024, "A", "R", 0), (2024, "C", "R", 0)], "race_year int, race_location string, session_type string, Time long"
    )
    got = sorted((r["race_location"], r["reason"]) for r in T.skipped_races(tel, laps, wx).collect())
    assert got == [("B", "no usable weather"), ("C", "no usable laps")]


def test_position_equals_comparing_all_samples(spark):
    draw = random.Random(7)
    rows, seq = [], 0
    for car in range(6):
        t, d = draw.randrange(0, 3_000_000), 0.0
        while t < 130_000_000:
            rows.append((2024, "Spa", "R", f"C{car}", seq, t, t // S.CHUNK_US, d))
            seq, t, d = seq + 1, t + draw.choice([0, 90_000, 700_000, 2_500_000]), d + draw.choice([0.0, 1.0, 40.0])
    samples = spark.createDataFrame(
        rows, "race_year int, race_location string, session_type string, driver_code string, seq long, "
        "SessionTime long, chunk long, relative_distance double"
    )
    got = {r["seq"]: r["position"] for r in S.running_position(samples).collect()}
    for *_, s, t, _, d in rows:
        best = {}
        for *_, car, _, u, _, e in rows:
            if abs(u - t) <= S.BAND_US:
                best[car] = max(best.get(car, 0.0), e)
        assert got[s] == 1 + sum(e > d for e in best.values())


def _samples_of_two_races(spark, rows):
    return spark.range(rows).selectExpr(
        "id AS seq", "2024 AS race_year", "concat('Spa', id % 2) AS race_location", "'R' AS session_type",
        "concat('C', id % 4) AS driver_code", "id * 1000000 AS SessionTime", "id * 0.5D AS Speed",
    )


def _physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_cut_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 20)
    twice = _samples_of_two_races(spark, 600).union(_samples_of_two_races(spark, 600))
    got = S.usable_samples(twice)
    assert got.rdd.getNumPartitions() == 60
    assert sorted(r["seq"] for r in got.collect()) == list(range(600))


def test_trimming_gathers_no_race_in_one_task(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trimmed = trim_first_instant(_samples_of_two_races(spark, 50))
        assert "SortMergeJoin" not in _physical_plan(trimmed)
        assert sorted(r["seq"] for r in trimmed.collect()) == list(range(2, 50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_laps_are_found_with_one_pass_over_the_samples(spark):
    plan = _physical_plan(T.lap_asof_join(spark, data_dir("sf0.01")))
    assert plan.count("REPARTITION_BY_COL") == 1


def test_running_position_lends_only_the_columns_it_compares(spark):
    samples = S.usable_samples(_samples_of_two_races(spark, 300)).withColumn("relative_distance", F.col("seq").cast("double"))
    lending = [line for line in _physical_plan(S.running_position(samples)).splitlines() if "Generate explode" in line]
    assert lending and not any("Speed" in line for line in lending)
