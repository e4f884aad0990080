"""Packing documents into training windows of one size, by best fit with conflicts.

Two documents of one source, or of one cluster of duplicates, never share a window.
Documents are dealt at random into shards of bounded size; each shard packs on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.simhash import near_groups
from pitwall.llm.texts import documents
from pitwall.session import ensure_worker_imports, materialize

#: Characters in a window, about two thousand tokens.
WINDOW = 8_192
#: Documents that one task packs together, about.
SHARD_ROWS = 8_192
#: Bins whose conflicts are compared at once.
BLOCK = 256


class Bins:
    """Open bins in order of the room they have left, each with a bitmap of what it holds."""

    def __init__(self, most: int, size: int, groups: int):
        self.room = np.zeros(most, np.int64)
        self.order = np.zeros(most, np.int64)
        self.held = np.zeros((most, groups // 64 + 1), np.uint64)
        self.size, self.count = size, 0

    def put(self, length: int, groups: list[int]) -> tuple[int, int]:
        """Put an item into the fullest bin that has room and no conflict; its number and room before.

        The search starts at the first bin with room enough and goes on to ever emptier ones.
        """
        words = [g >> 6 for g in groups]
        masks = [np.uint64(1 << (g & 63)) for g in groups]
        at = self._find(length, words, masks)
        if at is None:
            at, number, room = self.count, self.count, self.size
            self.count += 1
        else:
            number, room = int(self.order[at]), int(self.room[at])
        for word, mask in zip(words, masks, strict=True):
            self.held[number, word] |= mask
        to = int(np.searchsorted(self.room[:at], room - length))
        self.room[to + 1 : at + 1] = self.room[to:at].copy()
        self.order[to + 1 : at + 1] = self.order[to:at].copy()
        self.room[to], self.order[to] = room - length, number
        return number, room

    def _find(self, length: int, words: list[int], masks: list[np.uint64]) -> int | None:
        first = int(np.searchsorted(self.room[: self.count], length))
        for start in range(first, self.count, BLOCK):
            bins = self.order[start : min(start + BLOCK, self.count)]
            taken = np.zeros(len(bins), bool)
            for word, mask in zip(words, masks, strict=True):
                taken |= (self.held[bins, word] & mask) != 0
            if not taken.all():
                return start + int(taken.argmin())
        return None


def _groups(*columns: pd.Series) -> tuple[list[list[int]], int]:
    """For each row the bits of its values; a value that stands alone conflicts with nothing."""
    bits: list[list[int]] = [[] for _ in columns[0]]
    used = 0
    for column in columns:
        repeated = column.where(column.duplicated(keep=False))
        codes, names = pd.factorize(repeated)
        for row, code in zip(bits, codes.tolist(), strict=True):
            if code >= 0:
                row.append(used + code)
        used += len(names)
    return bits, used


def pack_shard(shard: pa.Table, window: int) -> pa.Table:
    """Bins for the rows ``shard, doc_id, length, source, cluster`` of one shard, longest rest first."""
    shard = shard.append_column("rest", pa.array(shard["length"].to_numpy() % window))
    shard = shard.sort_by([("rest", "descending"), ("doc_id", "ascending")])
    # Ids stay in Arrow: pandas would round whole numbers beside a null.
    ids, items = shard["doc_id"], shard.drop_columns("doc_id").to_pandas()
    groups, used = _groups(items["source"], items["cluster"])
    rests = items["rest"].tolist()
    bins = Bins(len(items), window, used)
    placed = [bins.put(rest, own) if rest else (-1, 0) for rest, own in zip(rests, groups, strict=True)]
    number, room = np.array(placed, np.int64).reshape(-1, 2).T
    whole = (items["length"] // window).to_numpy(np.int64)
    first = bins.count + np.cumsum(whole) - whole
    # The rest of each document, then its full windows, which fill a bin each.
    doc = np.r_[np.flatnonzero(number >= 0), np.repeat(np.arange(len(items)), whole)]
    tail = int((number >= 0).sum())
    nth = np.arange(len(doc) - tail) - np.repeat(np.cumsum(whole) - whole, whole)
    at = np.flatnonzero(number >= 0)
    rest = items["rest"].to_numpy(np.int64)
    return pa.table(
        {
            "bin_id": (int(items["shard"].iloc[0]) << 32) + np.r_[number[at], first[doc[tail:]] + nth],
            "bin_start": np.r_[window - room[at], np.zeros(len(nth), np.int64)],
            "doc_id": ids.take(pa.array(doc)),
            "doc_start": np.r_[whole[at] * window, nth * window],
            "length": np.r_[rest[at], np.full(len(nth), window)],
        }
    )


def pack(
    docs: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    window: int = WINDOW,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Pieces of all documents, each with its place in a bin of ``window`` units.

    Returns ``bin_id``, ``bin_start``, ``doc_id``, ``doc_start`` and ``length``.  A document
    longer than a window fills whole ones, and its rest is packed with other rests; none is
    cut otherwise.  Documents that share a ``source`` or a ``cluster`` get different bins; a
    null conflicts with nothing.  Empty and null documents take no room and have no piece.
    """
    ensure_worker_imports(docs.sparkSession)
    items = docs.select(
        "doc_id",
        F.coalesce(length, F.lit(0)).cast("long").alias("length"),
        source.cast("string").alias("source"),
        cluster.cast("long").alias("cluster"),
        F.rand(1).alias("draw"),
    ).where("length > 0")
    # The draw is stored: a task that runs again must not deal the rows anew.
    items = materialize(items, "packing-items")
    shards = max(1, -(-items.count() // shard_rows))
    dealt = items.select((F.col("draw") * shards).cast("long").alias("shard"), "doc_id", "length", "source", "cluster")
    return dealt.groupBy("shard").applyInArrow(
        lambda rows: pack_shard(rows, window),
        "bin_id long, bin_start long, doc_id long, doc_start long, length long",
    )


def _sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``length`` of each text, and as ``component`` its group of near copies."""
    return near_groups(docs.withColumn("length", F.length("text")), keep=("doc_id", "source", "length"))


def pack_texts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pieces of ``docs(doc_id, text, source)`` as of ``pack``, each with its ``text``.

    Rows are told apart by a stored key, so repeated and null ids keep their own texts.
    """
    # Characters count the same in SQL lengths and in patterns only if the text is valid.
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.make_valid_utf8("text").alias("text")
    )
    rows = materialize(rows, "packing-texts")
    keyed = rows.select(F.col("row").alias("doc_id"), "source", "text")
    pieces = pack(_sized(keyed), F.col("length"), F.col("source"), F.col("component"), window)
    # One pass cuts a text at the multiples of the window, where its pieces start.
    cuts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{window}}}"), F.lit(0))
    texts = rows.select("row", "doc_id", F.posexplode(cuts).alias("nth", "text"))
    texts = texts.withColumn("doc_start", F.col("nth").cast("long") * window)
    found = pieces.withColumnRenamed("doc_id", "row").join(texts, ["row", "doc_start"])
    return found.select("bin_id", "bin_start", "doc_id", "doc_start", "length", "text")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into windows of 8,192 characters, near copies and sources kept apart."""
    return pack(_sized(documents(spark, tables)), F.col("length"), F.col("source"), F.col("component"))
