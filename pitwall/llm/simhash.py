"""Near duplicates by SimHash: fingerprints a few bits apart are one group.

Finding the pairs needs no comparison of all with all.  A 64-bit fingerprint is cut into
``(distance + 1) / 2`` segments, rounded up: few enough that of two linked fingerprints one
segment differs by at most one bit.  Each segment is indexed once for every bit left out, so
such segments share an entry and an equality join finds them.  Few, long segments keep the
entries selective.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.texts import documents, map_texts
from pitwall.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 without a word.

    A-Z are lower-cased and words end at ASCII white space.  Every run of ``shingle`` words
    votes with its XXH64, repeats included; a shorter text votes once, as a whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = (b" ".join(words[i : i + shingle]) for i in range(n))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle: int) -> Callable[[list[bytes]], list]:
    return lambda texts: [[fingerprint(text, shingle) for text in texts]]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``(u, v)`` for each pair of different values of ``fp`` at most ``distance`` bits apart.

    ``prints`` has distinct values.  A pair may meet in several segments; it then comes more
    than once, which components do not mind.
    """
    segments = (distance + 2) // 2
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    # An entry's key is the segment with one bit cleared, and which bit of the 64 that was.
    spans = [(((1 << (b - a)) - 1) << a, bit) for a, b in zip(edges, edges[1:], strict=False) for bit in range(a, b)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    entries = F.array(
        *[
            F.struct(F.lit(bit).alias("bit"), F.col("fp").bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("part"))
            for mask, bit in spans
        ]
    )
    first = F.array(*[F.lit(a) for a in edges[:-1]])
    index = prints.select("fp", F.inline(entries))
    # The index has many rows for each fingerprint and grows with the table, so neither side is sent to all tasks.
    a, b = index.hint("merge").alias("a"), index.hint("merge").alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    segment = F.array(*[F.lit(signed(mask)) for mask, _ in spans])
    within = differ.bitwiseAND(F.element_at(segment, F.col("a.bit") + 1))
    # Equal segments share every entry; only that of their first bit brings the pair.
    once = (within != 0) | F.array_contains(first, F.col("a.bit"))
    met = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.fp") < F.col("b.fp"))
    return a.join(b, met & (F.bit_count(differ) <= distance) & once).select(
        F.col("a.fp").alias("u"), F.col("b.fp").alias("v")
    )


def near_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, keep: Sequence[str] = ("doc_id",), least: str = "doc_id"
) -> DataFrame:
    """Columns ``keep`` of each row of ``docs``, its ``fp``, its group and the group's smallest ``least``.

    ``component`` names the group by its smallest fingerprint, whatever ids the rows have, and
    ``component_least`` holds the smallest value of the kept column ``least``.
    """
    rows = materialize(map_texts(docs, _fingerprints(shingle), "fp long", keep=keep), "simhash")
    prints = rows.groupBy("fp").agg(F.min(least).alias("least"))
    parts = connected_components(links(prints.select("fp"), distance))
    joined = prints.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
    joined = joined.withColumn("component", F.coalesce("component", "fp"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_least"))
    groups = joined.join(smallest, "component").select("fp", "component", "component_least")
    return rows.join(groups, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of each row of ``docs(doc_id, text)``.

    Fingerprints link at ``distance`` or fewer differing bits, and ``component_id`` is the
    smallest ``doc_id`` that links reach, the row's own included.  Equal fingerprints are
    merged first, so copies cost nothing in the search.  Null and empty texts have
    fingerprint 0 and link like any other; null ids count only if a whole group has no other.
    Repeated rows come back as often as they came.
    """
    found = near_groups(docs, shingle, distance)
    return found.select("doc_id", "fp", F.col("component_least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group one row with the smallest ``doc_id`` stays.

    All columns are kept.  Rows are told apart by a stored key, so repeated and null ids cost
    no other text; a row without ``doc_id`` stays only if its whole group has none.
    """
    order = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.monotonically_increasing_id().alias("key")
    )
    rows = materialize(docs.withColumn("__row", order), "simhash-rows")
    found = near_groups(rows, shingle, distance, keep=("__row",), least="__row")
    dropped = found.where("__row.key <> component_least.key").select(F.col("__row.key").alias("__key"))
    return rows.join(dropped, rows["__row.key"] == dropped["__key"], "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its near-duplicate group."""
    found = near_duplicates(documents(spark, tables), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
