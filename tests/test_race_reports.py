"""Tyre stints, pit calls, rejected inputs, the radio run's report and telemetry on one clock."""

import json

import duckdb
import pandas as pd
import pytest

from pitwall.plans import laps, radio, rejects, telemetry
from pitwall.sources.tables import read_table
from pitwall.streaming import live
from tests.compare import assert_same_rows, check_query
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_tyre_stints(spark, scale):
    assert len(check_query(spark, laps.tyre_stints_query, "tyre_stints", data_dir(scale)))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_pit_calls_match_brute_force(spark, scale):
    root = data_dir(scale)
    got = radio.pit_call_outcomes_query(spark, root).toPandas()
    sessions = read_table(spark, root, "radio_sessions").toPandas().set_index("session_key")
    driven = read_table(spark, root, "lap_times").toPandas().dropna(subset=["LapNumber"]).sort_values("received_seq")
    driven = driven.drop_duplicates(["race_year", "race_location", "session_type", "Driver", "LapNumber"], keep="last")
    calls = radio.build_radio_events(spark, root).where("primary_event_type = 'pit_call'").toPandas()
    expected = []
    for call in calls.itertuples():
        session = sessions.loc[call.session_key]
        if session["session_type"] != "Race":
            continue
        race = (int(session["year"]), session["location"], "S" if session["session_name"] == "Sprint" else "R")
        own = driven[(driven["race_year"] == race[0]) & (driven["race_location"] == race[1])
                     & (driven["session_type"] == race[2]) & (driven["Driver"] == call.driver_abb)]
        begun = own[own["LapStartDate"] <= call.recording_time].sort_values(["LapStartDate", "LapNumber"])
        lap = begun["LapNumber"].iloc[-1] if len(begun) else None
        stops = own[own["PitInTime"].notna() & (own["LapNumber"] >= lap)] if lap is not None else own[:0]
        stop = stops["LapNumber"].min() if len(stops) else None
        expected.append((call.recording_url, call.driver_abb, *race, call.recording_time, lap, stop,
                         None if stop is None else stop - lap))
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_radio_report_counts_every_message(spark):
    root = data_dir("odd")
    row = radio.radio_silver_report(spark, root).first()
    assert row["kept"] + row["skipped"] == read_table(spark, root, "radio_messages").count()
    assert json.loads(row["report"]) == json.loads(radio.radio_event_report(spark, root).first()["report"])
    tables = [read_table(spark, root, n) for n in ("radio_messages", "radio_sessions", "driver_roster")]
    (nothing,) = radio.silver_report(tables[0].limit(0), *tables[1:]).collect()
    assert (nothing["kept"], nothing["skipped"], json.loads(nothing["report"])["Year"]) == (0, 0, {})


def test_radio_messages_hold_the_whole_event(spark):
    root = data_dir("odd")
    got = live.publish_radio_messages(spark, root).toPandas()
    urls = radio.filter_transcripts_query(spark, root).select("recording_url").distinct().toPandas()
    assert sorted(got["message_key"]) == sorted(urls["recording_url"])
    for key, text in zip(got["message_key"], got["body"]):
        body = json.loads(text)
        assert list(body) == live.RADIO_MESSAGE_FIELDS and body["recording_url"] == key
        assert isinstance(body["secondary_event_types"], list) and isinstance(body["strategy_signal"], dict)
        assert (body["notes"] == "") == (body["confidence"] >= 0.7)


def test_rejected_inputs(spark):
    root = data_dir("odd")
    got = rejects.rejected_inputs(spark, root).toPandas().set_index(["source", "reason"])
    assert [key for key in got.index] == [(s, r) for s, reasons in rejects.REASONS.items() for r in reasons]
    tables = {n: pd.read_parquet(f"{root}/{n}.parquet") for n in ("car_telemetry", "lap_times", "radio_messages", "timing_feed")}
    assert got.loc[("car_telemetry", "no_time"), "rejected"] == tables["car_telemetry"]["SessionTime"].isna().sum()
    assert got.loc[("lap_times", "no_lap_number"), "rejected"] == tables["lap_times"]["LapNumber"].isna().sum()
    blank = tables["radio_messages"]["transcript"].fillna("").str.strip() == ""
    assert got.loc[("radio_messages", "blank_transcript"), "rejected"] == blank.sum()
    useful = live.timing_deltas_query(spark, root).select("feed_file", "line_no").distinct().count()
    assert got.loc[("timing_feed", "no_update"), "rejected"] == len(tables["timing_feed"]) - useful
    for name, table in tables.items():
        assert (got.loc[name, "total"] == len(table)).all()


def test_resampling_example(spark):
    rows = [("A", 1, 40_000), ("A", 2, 250_000), ("B", 3, 59_950_000), ("B", 4, 60_130_000), ("B", 5, 60_130_000)]
    columns = "race_year int, race_location string, session_type string, driver_code string, seq long, session_time long"
    others = ("x", "y", "z", "speed", "rpm", "gear", "drs", "brake", "relative_distance", "position")
    bronze = spark.createDataFrame([(2024, "X", "R", *row) for row in rows], columns).selectExpr(
        "*", *[f"0 AS {name}" for name in others])
    ticks = {(r["driver_code"], r["tick"] // 100_000): r["sample_seq"] for r in telemetry.resample(bronze).collect()}
    assert {t: s for (d, t), s in ticks.items() if d == "A"} == {1: 1, 2: 1, **dict.fromkeys(range(3, 13), 2)}
    assert {t: s for (d, t), s in ticks.items() if d == "B"} == {600: 3, 601: 3, **dict.fromkeys(range(602, 612), 5)}


def test_resampling_matches_brute_force(spark, tmp_path):
    bronze = telemetry.build_bronze_telemetry(spark, data_dir("sf0.001"))
    bronze.write.parquet(str(tmp_path / "bronze"))
    got = telemetry.resample(spark.read.parquet(str(tmp_path / "bronze"))).toPandas()
    expected = duckdb.sql(f"""
        WITH held AS (
          SELECT *, unnest(range(CAST(ceil(session_time / 1e5) AS BIGINT), (session_time + 1000000) // 100000 + 1)) AS t
          FROM read_parquet('{tmp_path}/bronze/*.parquet'))
        SELECT race_year, race_location, session_type, driver_code, t * 100000 AS tick,
          arg_max(seq, (session_time, seq)) AS sample_seq
        FROM held GROUP BY ALL""").df()
    assert_same_rows(got, expected)
