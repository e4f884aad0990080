"""Race reports for strategists and fans: overtakes, what pit stops cost, championship tables and
where on the track each driver is fast.

Corrections replace what they correct: of a lap's or a result's deliveries only the latest counts.
A lap is set beside the driver's laps before and after it by joins on the lap number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.laps import RACE, final_deliveries
from pitwall.sources.tables import read_table

CELL_METRES = 50  # side of a square of the speed map


def laps_beside(laps: DataFrame, step: int, suffix: str) -> DataFrame:
    """``laps`` keyed by the lap ``step`` laps earlier, their other columns renamed with ``suffix``."""
    keys = [*RACE, "Driver"]
    others = [F.col(c).alias(c + suffix) for c in laps.columns if c not in [*keys, "LapNumber"]]
    return laps.select(*keys, (F.col("LapNumber") - step).alias("LapNumber"), *others)


def overtakes(laps: DataFrame) -> DataFrame:
    """Every change of places between two drivers from one lap to the next.

    ``in_pits`` says whether either was in the pits on one of the two laps.  Laps without a
    position are left out, and equal positions are no overtake.
    """
    placed = final_deliveries(laps, ["Position", "PitInTime", "PitOutTime"]).where("Position is not null")
    stopped = F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()
    placed = placed.select(*RACE, "Driver", "LapNumber", "Position", stopped.alias("stopped"))
    moves = placed.join(laps_beside(placed, -1, "_before"), [*RACE, "Driver", "LapNumber"]).select(
        *RACE, "LapNumber", "Driver", "Position", "Position_before",
        (F.col("stopped") | F.col("stopped_before")).alias("stopped"),
    )
    lap = [*RACE, "LapNumber"]
    other = moves.select(*lap, *[F.col(c).alias(f"other_{c}") for c in moves.columns if c not in lap])
    passed = (F.col("Position_before") > F.col("other_Position_before")) & (F.col("Position") < F.col("other_Position"))
    return moves.join(other, lap).where(passed).select(
        *lap, F.col("Driver").alias("driver"), F.col("other_Driver").alias("overtaken"),
        (F.col("stopped") | F.col("other_stopped")).alias("in_pits"),
    )


def pit_stop_costs(laps: DataFrame) -> DataFrame:
    """Per pit stop: seconds lost against the driver's median clean lap, places lost and the tyres.

    The time lost is that of the laps into and out of the pits.  A value is NULL when one that it
    needs is missing.
    """
    laps = final_deliveries(laps, ["PitInTime", "LapTime", "Position", "Compound", "IsAccurate", "Deleted"])
    clean = F.col("IsAccurate") & ~F.coalesce("Deleted", F.lit(False))
    normal = laps.where(clean).groupBy(*RACE, "Driver").agg(F.median("LapTime").alias("normal"))
    around = laps.select(*RACE, "Driver", "LapNumber", "LapTime", "Position", "Compound")
    key = [*RACE, "Driver", "LapNumber"]
    stops = (
        laps.where("PitInTime is not null").join(normal, [*RACE, "Driver"], "left")
        .join(laps_beside(around, 1, "_after"), key, "left").join(laps_beside(around, -1, "_before"), key, "left")
    )
    lost = F.col("LapTime") + F.col("LapTime_after") - 2 * F.col("normal")
    return stops.select(
        *key, (F.col("normal") / 1e6).alias("normal_lap_seconds"), (lost / 1e6).alias("seconds_lost"),
        (F.col("Position_after") - F.col("Position_before")).alias("places_lost"),
        F.col("Compound").alias("compound_before"), F.col("Compound_after").alias("compound_after"),
    )


def season_standings(results: DataFrame) -> DataFrame:
    """Championship tables of drivers and teams per year, from races and sprints.

    Equal points are told apart by wins, then seconds, then thirds, in races alone; who is still equal
    shares a place.  Points stay with the team they were won for.
    """
    columns = ["TeamName", "Points", "ClassifiedPosition"]
    final = results.groupBy(*RACE, "Abbreviation").agg(F.max_by(F.struct(*columns), "received_seq").alias("_r"))
    entries = F.array(
        F.struct(F.lit("driver").alias("competition"), F.col("Abbreviation").alias("name")),
        F.struct(F.lit("team").alias("competition"), F.col("_r.TeamName").alias("name")),
    )
    scored = final.select("race_year", "session_type", "_r.Points", "_r.ClassifiedPosition", F.inline(entries))
    podium = {"wins": "1", "seconds": "2", "thirds": "3"}
    in_race = F.col("session_type") == "R"
    tables = scored.where("name is not null").groupBy("race_year", "competition", "name").agg(
        F.round(F.sum(F.coalesce("Points", F.lit(0.0))), 2).alias("points"),
        *[F.count_if(in_race & (F.col("ClassifiedPosition") == place)).alias(name) for name, place in podium.items()],
        F.count("*").alias("results"),
    )
    order = Window.partitionBy("race_year", "competition").orderBy(*[F.desc(c) for c in ("points", *podium)])
    return tables.select(
        "race_year", "competition", "name", F.rank().over(order).alias("place"), "points", *podium, "results"
    )


def track_speed_map(telemetry: DataFrame, metres: int = CELL_METRES) -> DataFrame:
    """Each driver's mean speed by square of the track, beside the best driver's there.

    Samples without a finite place and speed are left out; copies of a sample count once.
    """
    known = [F.abs(F.col(c)) < float("inf") for c in ("X", "Y", "Speed")]
    cells = [F.floor(F.col(axis) / metres).alias(f"cell_{axis.lower()}") for axis in ("X", "Y")]
    samples = telemetry.where(known[0] & known[1] & known[2]).select("seq", *RACE, *cells, "driver_code", "Speed")
    square = [*RACE, "cell_x", "cell_y"]
    means = samples.dropDuplicates(["seq"]).groupBy(*square, "driver_code").agg(
        F.count("*").alias("samples"), F.avg("Speed").alias("mean_speed")
    )
    return means.withColumn("best_speed", F.max("mean_speed").over(Window.partitionBy(*square)))


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def season_overtakes(spark: SparkSession, root: str) -> DataFrame:
    return overtakes(read_table(spark, root, "season_laps", "lap_times"))


def season_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return pit_stop_costs(read_table(spark, root, "season_laps", "lap_times"))


def championship_tables(spark: SparkSession, root: str) -> DataFrame:
    return season_standings(read_table(spark, root, "session_results"))


def speed_map(spark: SparkSession, root: str) -> DataFrame:
    return track_speed_map(read_table(spark, root, "car_telemetry"))
