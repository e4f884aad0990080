"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so every distance is exact.  The search compares parts and
entries after a Walsh-Hadamard transform, which keeps distances but for a known factor and
moves most of a smooth part's weight into its first values.  Squared differences are added
up in that order, and an entry drops out as soon as it is farther than one already known.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import ensure_worker_imports, materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components count in steps of one part in this many.
SCALE = 256
#: Parts compared with all entries at a time, which bounds the memory of the search.
BLOCK = 1 << 12
#: Components from this size on are handled as Python's unbounded integers.
LARGE = 2.0**32
#: Sums leave a task in pieces of this many bits, so that they add up exactly at any size.
PIECE_BITS = 32
#: Rows of one label are joined with their total in this many groups, however many there are.
LABEL_GROUPS = 32


def walsh(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts`` and its squared distance, both exact.

    Both are tables of whole numbers, one row each; the first of equally near entries wins.
    Values too large for 64-bit sums are handled as Python's unbounded integers.
    """
    length = parts.shape[1]
    width = 1 << max(length - 1, 0).bit_length()
    largest = max((int(abs(table).max()) for table in (parts, entries) if table.size), default=0)
    if 4 * width**3 * largest**2 >= 1 << 63:
        parts, entries = parts.astype(object), entries.astype(object)
    # Zeros that would pad a part meet rows of the transform in vain, so those rows are left out.
    transform = walsh(width)[:, :length].T
    book = entries @ transform
    found = [_search(parts[i : i + BLOCK] @ transform, book) for i in range(0, len(parts), BLOCK)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Lengths grow by the width of the transform, and nothing else changes.
    return np.concatenate([index for index, _ in found]), np.concatenate([total for _, total in found]) // width


def _search(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`nearest`, for transformed parts and entries."""
    first = (parts[:, :1] - book[None, :, 0]) ** 2
    guess = first.argmin(1)
    bound = ((parts - book[guess]) ** 2).sum(1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    for i in range(1, parts.shape[1]):
        total = total + (parts[row, i] - book[entry, i]) ** 2
        near = total <= bound[row]
        row, entry, total = row[near], entry[near], total[near]
    # The guess itself always remains, so every part has a run of its own.
    start = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, start)
    best = np.flatnonzero(total == least[row])
    best = best[np.diff(row[best], prepend=-1) != 0]
    return entry[best], least


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < F.lit(math.inf)) & ~F.isnan(x), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite)


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """A table of the vectors' components in steps, each row filled up with zeros to ``length``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(flat) and abs(flat).max() >= LARGE:
        steps = np.array([int(x) * SCALE if abs(x) >= 2.0**53 else math.floor(x * SCALE) for x in flat.tolist()], object)
    else:
        steps = np.floor(flat * SCALE).astype(np.int64)
    if (sizes == length).all():
        return steps.reshape(len(vectors), length)
    table = np.zeros((len(vectors), length), steps.dtype)
    table[np.arange(length) < sizes[:, None]] = steps
    return table


def _table(vectors: list[list[float]], length: int) -> np.ndarray:
    return _whole(pa.array(vectors, pa.list_(pa.float64())), length)


def fit_codebooks(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> np.ndarray:
    """One codebook for each part of the vectors: whole numbers by part, entry and component.

    They start as the parts of the ``entries`` rows with the smallest ``key`` and are moved
    ``rounds`` times to the mean of the parts nearest to them, rounded down; an entry without
    parts stays.  Shorter vectors are filled up with zeros.  All rows count; only sums, of the
    codebooks' own size, reach the driver.
    """
    ensure_worker_imports(vectors.sparkSession)
    rows = usable(vectors, vector)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    length = -(-longest // parts) * parts
    order = [F.col(key).isNull(), F.col(key), F.col(vector)]
    first = [r[0] for r in rows.orderBy(*order).select(F.col(vector).cast("array<double>")).limit(entries).collect()]
    books = _table(first, length).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _moved(rows, vector, books)
    return books


def _moved(rows: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean of its parts."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), object)
        for batch in batches:
            table = _whole(batch.column(0), parts * width).reshape(len(batch), parts, width)
            for p in range(parts):
                index, _ = nearest(table[:, p], books[p])
                count[p] += np.bincount(index, minlength=entries)
                order = np.argsort(index, kind="stable")
                used, start = np.unique(index[order], return_index=True)
                if len(used):
                    total[p, used] += np.add.reduceat(table[order, p], start).astype(object)
        cells = [(i, 0, int(n)) for i, n in enumerate(count.ravel()) if n]
        for i, value in enumerate(total.ravel(), count.size):
            cells += [(i, piece, bits) for piece, bits in enumerate(_pieces(int(value)))]
        columns = zip(*cells, strict=True) if cells else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "piece", "bits"])

    found = rows.select(vector).mapInArrow(sums, "cell long, piece long, bits long")
    cells = [0] * (parts * entries * (1 + width))
    for row in found.groupBy("cell", "piece").agg(F.sum("bits").alias("bits")).collect():
        cells[row["cell"]] += row["bits"] << (PIECE_BITS * row["piece"])
    count = np.array(cells[: parts * entries], object).reshape(parts, entries, 1)
    total = np.array(cells[parts * entries :], object).reshape(books.shape)
    moved = np.where(count > 0, total // np.maximum(count, 1), books)
    return moved.astype(np.int64) if all(abs(x) < LARGE * SCALE for x in moved.flat) else moved


def _pieces(value: int) -> Iterator[int]:
    """A whole number in pieces from its lowest bits up; the last one carries the sign."""
    while not -(1 << PIECE_BITS) < value < 1 << PIECE_BITS:
        yield value & ((1 << PIECE_BITS) - 1)
        value >>= PIECE_BITS
    if value:
        yield value


def encode(
    vectors: DataFrame, books: np.ndarray, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id", "label")
) -> DataFrame:
    """Columns ``keep`` of each usable row with its ``code`` and its ``error``.

    ``code`` has two hexadecimal digits for each part, and ``error`` is the squared distance
    between the vector and what the code stands for, in steps; null if a long cannot hold it.
    Repeated rows each get their own result; rows without a usable vector have none.
    """
    parts, _, width = books.shape
    rows = usable(vectors, vector).select(*keep, vector)
    schema = rows.drop(vector).schema.add("code", "string").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _whole(batch.column(len(keep)), parts * width).reshape(len(batch), parts, width)
            found = [nearest(table[:, p], books[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            errors = [sum(map(int, row)) for row in zip(*[total for _, total in found], strict=True)]
            columns = [
                pa.array([code.tobytes().hex() for code in codes], pa.string()),
                pa.array([error if error < 1 << 63 else None for error in errors], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], schema.names)

    return rows.mapInArrow(run, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    entries = [books[p][index] for p, index in enumerate(bytes.fromhex(code))]
    return np.concatenate(entries).astype(np.float64) / SCALE


def codebooks_digest(books: np.ndarray) -> str:
    """A digest of all entries, by part, entry and component."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.flat).encode()).hexdigest()


def with_total(rows: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of equal ``group``, nulls being equal.

    A total is spread over several keys, so that a group with very many rows is not one task's work.
    Null if a long cannot hold the total.
    """
    totals = rows.groupBy(F.col(group).alias("__group")).agg(F.try_sum(value).alias(name))
    spread = totals.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1))))
    dealt = rows.withColumn("__deal", F.pmod(F.xxhash64(*rows.columns), F.lit(LABEL_GROUPS)).cast("int"))
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__deal") == F.col("__part"))
    return dealt.join(spread, same).select(*rows.columns, name)


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's code, its error, the error of its whole label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    books = fit_codebooks(vectors)
    codes = materialize(encode(vectors, books), "vector-codes")
    rows = with_total(codes, "label", F.col("error"), "label_error")
    digest = F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    return rows.select("vec_id", "code", "error", "label_error", digest)
