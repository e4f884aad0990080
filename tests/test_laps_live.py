"""Lap records, standings and the live streams, checked against SQL and their batch forms."""

import json
import os
import shutil
import tempfile
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_seconds
from pitwall.plans import laps as L
from pitwall.sources.tables import read_table
from pitwall.streaming import live
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]

SQL_CASES = [
    ("lap_summary", L.lap_summary_query),
    ("latest_lap", L.latest_lap_query),
    ("standings_by_lap", L.standings_by_lap_query),
    ("lap_records", L.lap_records_query),
    ("result_records", L.result_records_query),
    ("timing_deltas", live.timing_deltas_query),
    ("lap_time_seconds", live.lap_time_values),
    ("live_grid_state", live.live_grid_state),
]


def test_standings_example(spark):
    rows = [(1, 2024, "X", "R", "A", 1.0, 1.0), (2, 2024, "X", "R", "A", 2.0, 1.0),
            (3, 2024, "X", "R", "A", 3.0, 1.0), (4, 2024, "X", "R", "B", 1.0, 2.0)]
    laps = spark.createDataFrame(
        rows, "received_seq long, race_year int, race_location string, session_type string, Driver string, "
        "LapNumber double, Position double")
    got = sorted((r["lap"], r["Driver"], r["driver_lap"]) for r in L.standings_by_lap(laps).collect())
    assert got == [(1, "A", 1.0), (1, "B", 1.0), (2, "A", 2.0), (2, "B", 1.0), (3, "A", 3.0), (3, "B", 1.0)]


def test_lap_time_text(spark):
    texts = ["1:32.5", "28.25", "1:02:03", "", "x", "0:59.999", "1:", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(lap_time_seconds("raw")).collect()]
    assert got[:5] == [92.5, 28.25, None, None, None]
    assert got[5] == pytest.approx(59.999) and got[6] is None and got[7] == 12.0


# Made-up timing lines covering each envelope and the bad cases.
FEED_LINES = [
    '2024-07-11T05:02:13Z TimingData {"Lines":{"34":{"Position":"15","GapToLeader":"+24.892"}}}',
    '{"M": [{"H": "Streaming", "A": ["TimingData", {"Lines": {"51": {"LastLapTime": {"Value": "2:14.136"},'
    ' "Sectors": [{"Value": "41.5"}, {"Value": ""}, "44.2"]}}}, "t"]}]}',
    '{"R": {"TimingData": "{\\"Lines\\": {\\"7\\": {\\"Position\\": {\\"Value\\": 3}}}}"}, "T": "t"}',
    '{"Lines": {"9": {"LastLapTime": "1:30.0", "Sectors": {"0": {"Value": "30.0"}}}}}',
    "heartbeat",
    '{not json}',
    '{"Lines": "not an object"}',
    "",
]


def test_timing_deltas_envelopes(spark):
    rows = [("f", i, 2024, "X", "R", line) for i, line in enumerate(FEED_LINES)]
    feed = spark.createDataFrame(
        rows, "feed_file string, line_no long, race_year int, race_location string, session_type string, line string")
    got = {r["driver_number"]: r for r in live.timing_deltas(feed).collect()}
    assert set(got) == {"34", "51", "7", "9"}
    assert got["34"]["position_raw"] == "15" and got["34"]["gap_raw"] == "+24.892"
    assert got["51"]["lap_time_raw"] == "2:14.136"
    assert (got["51"]["sector1_raw"], got["51"]["sector2_raw"], got["51"]["sector3_raw"]) == ("41.5", "", "44.2")
    assert got["7"]["position_raw"] == "3"
    assert got["9"]["lap_time_raw"] == "1:30.0" and got["9"]["sector1_raw"] is None


def test_deeply_nested_lines_stop_nothing(spark):
    # Made-up lines: one nested beyond any parser's depth, one deep but readable, one plain.
    deep = lambda n, inner: '{"a":[' * n + inner + "]}" * n
    lines = [deep(200_000, "1"), '{"a":' + json.dumps('{"Lines":' * 200_000) + "}", deep(2_000, '{"Lines":{"7":{"Position":"3"}}}')]
    rows = [("f", i, 2024, "Spa", "R", line) for i, line in enumerate([*lines, '{"Lines":{"8":{"Position":"4"}}}'])]
    feed = spark.createDataFrame(
        rows, "feed_file string, line_no long, race_year int, race_location string, session_type string, line string"
    )
    got = {(r["line_no"], r["driver_number"], r["position_raw"]) for r in live.timing_deltas(feed).collect()}
    assert (3, "8", "4") in got and got <= {(2, "7", "3"), (3, "8", "4")}


def test_grid_state_example(spark):
    rows = [("f", 0, "1", "2", None), ("f", 1, "1", "", "1:30"), ("f", 2, "1", None, "x")]
    deltas = spark.createDataFrame(rows, "feed_file string, line_no long, driver_number string, "
                                         "position_raw string, lap_time_raw string")
    for c in ["gap_raw", "sector1_raw", "sector2_raw", "sector3_raw"]:
        deltas = deltas.withColumn(c, F.lit(None).cast("string"))
    deltas = deltas.withColumns({"race_year": F.lit(2024), "race_location": F.lit("X"), "session_type": F.lit("R")})
    row = live.grid_state(deltas).first()
    assert row["position"] == "2" and row["lap_time_seconds"] is None


def _split_table(root: str, name: str, parts: int, order: str) -> str:
    """Copy a table into ``parts`` part files in delivery order, for micro-batches."""
    folder = tempfile.mkdtemp(prefix="pitwall-stream-")
    target = Path(folder) / f"{name}.parquet"
    target.mkdir()
    table = pq.read_table(f"{root}/{name}.parquet").to_pandas().sort_values(order, kind="stable")
    size = -(-len(table) // parts)
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        if len(chunk):
            chunk.to_parquet(target / f"part-{i:03d}.parquet", index=False)
    return folder


def _run_in_two_stops(spark, build, folder, name, mode="append", keys=None):
    """Run a stream over half the part files, stop, then restart it on the rest."""
    target = Path(folder) / f"{name}.parquet"
    parts = sorted(target.iterdir())
    hold = Path(tempfile.mkdtemp(prefix="pitwall-hold-"))
    later = parts[len(parts) // 2:]
    for p in later:
        shutil.move(str(p), hold / p.name)
    base = tempfile.mkdtemp(prefix="pitwall-run-")
    out = f"{base}/out"

    def each(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    def once():
        stream = build(live.stream_table(spark, folder, name, max_files_per_trigger=1))
        q = (stream.writeStream.foreachBatch(each).outputMode(mode)
             .option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()

    once()
    for p in later:
        shutil.move(str(hold / p.name), target / p.name)
    once()
    return spark.read.parquet(out)


def test_new_laps_once_across_restart(spark):
    root = data_dir("odd")
    folder = _split_table(root, "lap_times", 4, "received_seq")
    emitted = _run_in_two_stops(
        spark, lambda s: live.emit_once(live.new_lap_rows(s), live.NEW_LAP_KEYS), folder, "lap_times")
    assert emitted.select("batch_id").distinct().count() >= 3
    keys = emitted.groupBy(*live.NEW_LAP_KEYS).count()
    assert keys.where("count > 1").count() == 0
    batch = live.first_deliveries(live.new_lap_rows(read_table(spark, root, "lap_times")), live.NEW_LAP_KEYS)
    cols = [*live.NEW_LAP_KEYS, "received_seq", *live.NEW_LAP_COLUMNS]
    assert_same_rows(emitted.select(*cols).toPandas(), batch.select(*cols).toPandas(), cols)


def test_new_results_once(spark):
    root = data_dir("odd")
    folder = _split_table(root, "session_results", 3, "received_seq")
    emitted = _run_in_two_stops(
        spark, lambda s: live.emit_once(live.result_rows(s), live.NEW_RESULT_KEYS), folder, "session_results")
    batch = live.first_deliveries(live.result_rows(read_table(spark, root, "session_results")), live.NEW_RESULT_KEYS)
    cols = [*live.NEW_RESULT_KEYS, "received_seq", "driver_code", "classified_position", "time_seconds", "points"]
    assert_same_rows(emitted.select(*cols).toPandas(), batch.select(*cols).toPandas(), cols)


def test_latest_laps_any_order(spark):
    root = data_dir("odd")
    folder = _split_table(root, "lap_times", 4, "LapNumber")  # not in delivery order
    emitted = _run_in_two_stops(spark, live.latest_lap_updates, folder, "lap_times", mode="update")
    current = live.latest_per_key(emitted, [*live.RACE, "Driver"])
    expected = L.latest_lap_query(spark, root).select(
        *live.RACE, "Driver", F.col("LapNumber").alias("lap_number"), "received_seq")
    cols = [*live.RACE, "Driver", "lap_number", "received_seq"]
    assert_same_rows(current.select(*cols).toPandas(), expected.toPandas(), cols)


def test_grid_stream_equals_batch(spark):
    root = data_dir("odd")
    folder = _split_table(root, "timing_feed", 4, ["feed_file", "line_no"])
    emitted = _run_in_two_stops(
        spark, lambda s: live.stream_grid_state(live.timing_deltas(s)), folder, "timing_feed")
    current = live.latest_per_key(emitted.drop("batch_id"), [*live.RACE, "driver_number"], "grid_version")
    batch = live.grid_state(live.timing_deltas(read_table(spark, root, "timing_feed")))
    cols = live.GRID_COLUMNS
    assert_same_rows(current.select(*cols).toPandas(), batch.select(*cols).toPandas(), cols)


def test_radio_stream_classifies_each_url_once(spark):
    root = data_dir("odd")
    got = live.live_radio_events(spark, root)
    assert got.groupBy("recording_url").count().where("count > 1").count() == 0
    msgs = pd.read_parquet(f"{root}/radio_messages.parquet")
    usable = msgs[msgs["transcript"].fillna("").str.strip().str.len() > 0]
    assert got.count() == usable["recording_url"].nunique()


def test_size_limited_batches():
    items = ["x" * 400_000, "y" * 400_000, "z" * 400_000, "w" * 10]
    batches = list(live.size_limited_batches(items))
    assert [len(b) for b in batches] == [2, 2]
    assert all(sum(len(i) + 1 for i in b) + 2 <= live.MESSAGE_BYTES_LIMIT for b in batches)
    with pytest.raises(ValueError):
        list(live.size_limited_batches(["x" * 8], limit=10))
    assert list(live.size_limited_batches(["x" * 7], limit=10)) == [["x" * 7]]


def test_publish_sends_each_lap_and_nothing_without_sink(spark):
    root = data_dir("sf0.01")
    messages = live.lap_messages(live.first_deliveries(
        live.new_lap_rows(read_table(spark, root, "lap_times")), live.NEW_LAP_KEYS))
    out = Path(tempfile.mkdtemp(prefix="pitwall-sent-"))
    assert live.publish_stream(messages, None, str(out / "ckpt")) is None

    def to_files(batch, folder=str(out)):
        name = f"{os.getpid()}-{len(os.listdir(folder))}-{id(batch)}.json"
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(batch, fh)

    publish = live.partition_publisher(to_files, "body")
    messages.select("body").foreachPartition(publish)
    sent = [m for f in out.glob("*.json") for m in json.loads(f.read_text())]
    keys = {json.loads(m)["driver_code"] + str(json.loads(m)["lap_number"]) for m in sent}
    assert len(sent) == messages.count() and len(keys) == messages.count()


def test_radio_stream_with_watermark(spark):
    root = data_dir("sf0.01")
    roster = read_table(spark, root, "driver_roster")
    bounded = live.live_radio(live.stream_table(spark, root, "radio_messages"), roster, watermark="1 hour")
    got = live.run_available(bounded, spark, "radio-watermark").drop("batch_id")
    assert got.groupBy("recording_url").count().where("count > 1").count() == 0
    msgs = pd.read_parquet(f"{root}/radio_messages.parquet")
    usable = msgs[msgs["transcript"].fillna("").str.strip().str.len() > 0]
    dated = usable[usable["date"].fillna("").str.contains(r"(?:Z|[+-]\d{2}:?\d{2})$")]
    assert got.count() == dated["recording_url"].nunique()


def test_new_laps_with_event_time_bound(spark):
    root = data_dir("odd")
    folder = _split_table(root, "lap_times", 4, "received_seq")
    emitted = _run_in_two_stops(
        spark,
        lambda s: live.emit_once(live.new_lap_rows(s), live.NEW_LAP_KEYS, watermark=("lap_start_date", "2 hours")),
        folder, "lap_times")
    assert emitted.groupBy(*live.NEW_LAP_KEYS).count().where("count > 1").count() == 0
    batch = live.first_deliveries(live.new_lap_rows(read_table(spark, root, "lap_times")), live.NEW_LAP_KEYS)
    cols = [*live.NEW_LAP_KEYS, "received_seq"]
    assert_same_rows(emitted.select(*cols).toPandas(), batch.select(*cols).toPandas(), cols)


def _file_sink(folder: Path):
    """A stand-in for the bus or dashboard: each call writes one file with a message a line."""
    folder.mkdir()
    target = str(folder)

    def send(batch):
        import uuid

        with open(f"{target}/{uuid.uuid4().hex}", "w") as file:
            file.write("\n".join(batch))

    return send


def _sent(folder: Path) -> list:
    return [json.loads(line) for file in folder.iterdir() for line in file.read_text().splitlines()]


def test_radio_events_are_published_once_across_a_restart(spark, tmp_path):
    """The recordings are made up for the test."""
    schema = "recording_url string, action_type string"
    sent, source = tmp_path / "sent", tmp_path / "events"
    send = _file_sink(sent)

    for urls in (["a", "b"], ["c"]):
        spark.createDataFrame([(u, "push") for u in urls], schema).write.mode("append").parquet(str(source))
        messages = live.radio_messages(spark.readStream.schema(schema).parquet(str(source)))
        query = live.publish_stream(messages, {"kind": "bus", "send": send}, str(tmp_path / "ckpt"), {"availableNow": True})
        query.awaitTermination()
    bodies = _sent(sent)
    assert sorted(b["recording_url"] for b in bodies) == ["a", "b", "c"]
    assert {b["action_type"] for b in bodies} == {"push"}


def _halves(folder: str, name: str) -> list[list[tuple[Path, Path]]]:
    """The table's part files in two lots, each as (where it waits, where the stream finds it)."""
    hold = Path(tempfile.mkdtemp(prefix="pitwall-hold-"))
    parts = sorted((Path(folder) / f"{name}.parquet").iterdir())
    middle = len(parts) // 2
    return [[(part, part) for part in parts[:middle]], [(Path(shutil.move(part, hold)), part) for part in parts[middle:]]]


@pytest.mark.parametrize("kind,table,rows,keys,messages", [
    ("bus", "lap_times", live.new_lap_rows, live.NEW_LAP_KEYS, live.lap_messages),
    ("dashboard", "session_results", live.result_rows, live.NEW_RESULT_KEYS, live.result_elements),
], ids=["laps", "results"])
def test_every_key_is_published_across_a_restart(spark, tmp_path, kind, table, rows, keys, messages):
    root = data_dir("odd")
    folder = _split_table(root, table, 4, "received_seq")
    sink = {"kind": kind, "send": _file_sink(tmp_path / "sent")}
    for lot in _halves(folder, table):
        for waiting, part in lot:
            shutil.move(waiting, part)
        stream = messages(live.emit_once(rows(live.stream_table(spark, folder, table)), keys))
        live.publish_stream(stream, sink, str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    sent = _sent(tmp_path / "sent")
    if kind == "dashboard":
        sent = [element for array in sent for element in array]
    expected = live.first_deliveries(rows(read_table(spark, root, table)), keys)
    column = "received_seq"
    assert sorted(body[column] for body in sent) == sorted(r[column] for r in expected.select(column).collect())


def test_oversized_messages_are_stored_not_sent(spark, tmp_path):
    """Messages made up for the test: one is longer than the limit in bytes, though not in characters."""
    schema = "body string"
    bodies = ['"short"', '"' + "é" * 30 + '"', '"' + "e" * 30 + '"']
    spark.createDataFrame([(b,) for b in bodies], schema).write.parquet(str(tmp_path / "source"))
    messages = spark.readStream.schema(schema).parquet(str(tmp_path / "source"))
    sink = {"kind": "bus", "send": _file_sink(tmp_path / "sent")}
    live.publish_stream(
        messages, sink, str(tmp_path / "ckpt"), {"availableNow": True}, oversized=str(tmp_path / "large"), limit=50
    ).awaitTermination()
    assert sorted(_sent(tmp_path / "sent")) == ["e" * 30, "short"]
    assert [r["body"] for r in spark.read.parquet(str(tmp_path / "large")).collect()] == [bodies[1]]


def test_stream_goes_on_in_its_folder(spark, tmp_path):
    source, location = str(tmp_path / "source"), str(tmp_path / "run")
    for n in (1, 2):
        spark.createDataFrame([(n,)], "n int").write.mode("append").parquet(source)
        rows = live.run_available(spark.readStream.schema("n int").parquet(source), spark, "numbers", location=location)
        assert sorted((r["n"], r["batch_id"]) for r in rows.collect()) == [(i, i - 1) for i in range(1, n + 1)]
    again = live.run_available(spark.readStream.schema("n int").parquet(source), spark, "numbers", location=location)
    assert again.count() == 2
