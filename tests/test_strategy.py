"""Overtakes, pit stops, championship tables and the speed map."""

import pytest

from pitwall.plans import strategy
from tests.compare import check_query
from tests.conftest import data_dir

QUERIES = {
    "overtakes": strategy.season_overtakes, "pit_stop_costs": strategy.season_pit_stops,
    "season_standings": strategy.championship_tables, "track_speed_map": strategy.speed_map,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, scale, name):
    assert len(check_query(spark, QUERIES[name], name, data_dir(scale)))


def _laps(spark, rows):
    schema = ("Driver string, LapNumber double, received_seq long, Position double, LapTime long, PitInTime long, "
              "Compound string, IsAccurate boolean, Deleted boolean")
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "2024 AS race_year", "'X' AS race_location", "'R' AS session_type", "cast(null AS long) AS PitOutTime")


def test_one_lap_past_two_cars(spark):
    # Made-up laps: C passes A and B on lap 2, where A stops; the first delivery of C's lap is corrected.
    places = {"A": (1.0, 2.0), "B": (2.0, 3.0), "C": (3.0, 1.0), "D": (4.0, None)}
    rows = [(d, n + 1.0, 10 + n, p, 90, 5 if (d, n) == ("A", 1) else None, "SOFT", True, None)
            for d, ps in places.items() for n, p in enumerate(ps)]
    rows.append(("C", 2.0, 1, 4.0, 90, None, "SOFT", True, None))
    got = {(r["driver"], r["overtaken"], r["LapNumber"]): r["in_pits"] for r in strategy.overtakes(_laps(spark, rows)).collect()}
    assert got == {("C", "A", 2.0): True, ("C", "B", 2.0): False}


def test_cost_of_a_stop(spark):
    # Made-up laps: 90 s is normal, the stop on lap 3 costs 5 + 18 s and two places; no lap follows the one on lap 5.
    times, places = (90, 90, 95, 108, 90), (1, 1, 1, 3, 2)
    rows = [("A", i + 1.0, i, float(p), t * 1_000_000, 1 if i in (2, 4) else None, "SOFT" if i < 3 else "HARD", i not in (2, 3), None)
            for i, (t, p) in enumerate(zip(times, places))]
    got = [tuple(r)[4:] for r in strategy.pit_stop_costs(_laps(spark, rows)).orderBy("LapNumber").collect()]
    assert got == [(3.0, 90.0, 23.0, 2.0, "SOFT", "HARD"), (5.0, 90.0, None, None, "HARD", None)]
