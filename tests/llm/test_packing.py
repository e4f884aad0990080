"""Packing keeps every character once and every conflict apart."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import pack_windows
from pitwall.llm.packing import Bins, pack, pack_texts, packed_documents
from tests.llm.conftest import prose


def test_every_piece_once_and_no_conflict(odd_documents, no_documents):
    pack_ = lambda docs: pack(docs, F.length("text"), F.col("source"), F.xxhash64("text"), window=1000, shard_rows=6)
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces, rows = pack_(docs).collect(), {r["doc_id"]: r for r in docs.collect()}
    at, sources = defaultdict(list), defaultdict(list)
    bins = defaultdict(list)
    for p in pieces:
        at[p["doc_id"]].append((p["doc_start"], p["length"]))
        bins[p["bin_id"]].append((p["bin_start"], p["length"]))
        sources[p["bin_id"]].append(rows[p["doc_id"]]["source"])
    for i, row in rows.items():
        end = 0
        for start, length in sorted(at[i]):
            assert start == end
            end += length
        assert end == len(row["text"] or "")
    for number, items in bins.items():
        end = 0
        for start, length in sorted(items):
            assert start == end
            end += length
        assert end <= 1000 and len(set(sources[number])) == len(sources[number])
    assert pack_(odd_documents).count() > len(pieces)
    assert pack_(no_documents).count() == 0


def test_windows_hold_the_texts_of_their_own_rows(spark, odd_documents, no_documents):
    # Made-up texts: two under one id, one without any, and one of characters outside the basic plane.
    rows = [(1, "ab\n" * 9, "s"), (1, "xyz" * 5, "t"), (None, "no id", "u"), (2, "😀é" * 11, None), (3, "", "s"), (4, None, "s")]
    pieces = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), window=10).collect()
    want = [(i, at, text[at : at + 10]) for i, text, _ in rows for at in range(0, len(text or ""), 10)]
    assert sorted(map(str, want)) == sorted(str((p["doc_id"], p["doc_start"], p["text"])) for p in pieces)
    assert all(len(p["text"]) == p["length"] for p in pieces)
    got = pack_windows(spark, odd_documents, "").collect()
    assert sum(len(p["text"]) for p in got) == sum(len(r["text"] or "") for r in odd_documents.collect())
    assert pack_texts(no_documents).count() == 0


def test_large_ids_stay_whole_beside_null_ones(spark):
    ids = [(1 << 60) + 1, None, (1 << 60) + 2, 7]
    docs = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")
    pieces = pack(docs, F.length("text"), F.lit(None), F.lit(None), window=20).collect()
    assert sorted(str(p["doc_id"]) for p in pieces) == sorted(map(str, ids))


def test_near_copies_of_different_sources_are_kept_apart(spark, tmp_path):
    # Made-up copies that differ in white space and capitals, beside texts of their own.
    copies = [(i, prose(3, 80).replace(" ", " " * (i + 1), i).title(), f"s{i}") for i in range(8)]
    others = [(i, prose(i, 50 + i), f"s{i}") for i in range(8, 16)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for pieces in (packed_documents(spark, str(tmp_path)), pack_texts(docs)):
        bins = [p["bin_id"] for p in pieces.collect() if p["doc_id"] < 8]
        assert len(bins) == len(set(bins)) == 8


def test_the_tightest_bin_without_conflict_is_taken():
    draw = np.random.default_rng(4)
    bins, room, held = Bins(400, 100, 70), [], []
    for _ in range(400):
        length, groups = int(draw.integers(1, 60)), sorted({int(draw.integers(5)), 5 + int(draw.integers(65))})
        open_ = [r for r, h in zip(room, held) if r >= length and not h & set(groups)]
        number, before = bins.put(length, groups)
        assert before == min(open_, default=100)
        if number == len(room):
            assert not open_
            room.append(100)
            held.append(set())
        assert room[number] == before and not held[number] & set(groups)
        room[number] -= length
        held[number] |= set(groups)
