"""Writers and counters the jobs rely on: partition-replacing reruns, CSV and JSON exports,
kept and skipped counts, and retried sends."""

import csv
import glob
import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.plans import radio as P
from pitwall.plans import social as S
from pitwall.sources.tables import read_table
from pitwall.streaming import live
from tests.conftest import data_dir


def test_events_csv_round_trip(spark):
    root = data_dir("sf0.01")
    events = P._events(spark, root)
    path = tempfile.mkdtemp(prefix="pitwall-csv-") + "/events"
    P.write_events_csv(events, path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    expected = P.csv_view(events).toPandas()
    assert len(rows) == len(expected)
    assert list(rows[0].keys()) == events.columns
    got = sorted((r["recording_url"], json.loads(r["secondary_event_types"]) if r["secondary_event_types"] else [])
                 for r in rows)
    want = sorted((u, json.loads(s)) for u, s in zip(expected["recording_url"], expected["secondary_event_types"]))
    assert got == want


def test_recordings_json_and_empty(spark):
    root = data_dir("sf0.01")
    recs = P.build_radio_recordings(spark, root)
    path = tempfile.mkdtemp(prefix="pitwall-json-") + "/rec"
    assert P.write_recordings(recs, path)
    assert spark.read.json(path).count() == recs.count()
    empty_path = tempfile.mkdtemp(prefix="pitwall-json-") + "/none"
    assert not P.write_recordings(recs.limit(0), empty_path)
    assert not glob.glob(f"{empty_path}/*")


def test_transcript_counts(spark):
    root = data_dir("odd")
    counts = P.transcript_counts(read_table(spark, root, "radio_messages")).first()
    msgs = pd.read_parquet(f"{root}/radio_messages.parquet")
    kept = (msgs["transcript"].fillna("").str.strip().str.len() > 0).sum()
    assert (counts["kept"], counts["skipped"], counts["total"]) == (kept, len(msgs) - kept, len(msgs))
    assert P.filter_transcripts_query(spark, root).count() == kept


def test_post_counts(spark):
    root = data_dir("odd")
    counts = S.post_counts(read_table(spark, root, "social_profiles")).first()
    exploded = S.explode_posts(read_table(spark, root, "social_profiles"))
    assert counts["posts"] - counts["dropped_no_timestamp"] == exploded.count()
    bad = exploded.where(F.col("timestamp") == "yesterday").count()
    assert counts["dropped_bad_timestamp"] >= bad


def test_send_is_retried(monkeypatch):
    monkeypatch.setattr(live.time, "sleep", lambda seconds: None)
    calls = []

    def flaky(batch):
        calls.append(len(batch))
        if len(calls) < 3:
            raise ConnectionError("made-up transient failure for the test")

    live._send_with_retry(flaky, ["a", "b"], attempts=4)
    assert calls == [2, 2, 2]

    def broken(batch):
        raise ConnectionError("made-up permanent failure for the test")

    with pytest.raises(ConnectionError):
        live._send_with_retry(broken, ["a"], attempts=2)
