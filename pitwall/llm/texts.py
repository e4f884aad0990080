"""Shared ways to read whole texts in Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.session import ensure_worker_imports

#: Texts are handed to Python in runs of about this many bytes, so that long ones stay bounded.
RUN_BYTES = 8 << 20


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    results: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Columns ``keep`` of ``docs`` and those that ``compute`` derives from each whole text.

    ``compute`` takes a list of UTF-8 texts (a null is empty) and returns one sequence for
    each column of the DDL string ``results``.  Only the named columns leave the scan.
    """
    ensure_worker_imports(docs.sparkSession)
    kept = [docs[name] for name in keep]
    derived = StructType.fromDDL(results)
    source = docs.select(*kept, F.coalesce(docs[text].cast("binary"), F.lit(b"")).alias("__text"))
    schema = StructType(source.schema.fields[:-1] + derived.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_runs(batch):
                columns = compute(part.column(part.num_columns - 1).to_pylist())
                arrays = [part.column(i) for i in range(part.num_columns - 1)]
                arrays += [pa.array(c, arrow.field(len(arrays) + i).type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=arrow.names)

    return source.mapInArrow(run, schema)


def bounded_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose last column holds about ``RUN_BYTES`` or a single text."""
    start = size = 0
    for i, value in enumerate(batch.column(batch.num_columns - 1)):
        size += len(value.as_buffer())
        if size >= RUN_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def training_share(rows: DataFrame, label: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of ``doc_id``.

    The bound keeps a model fit on one machine small however large the table is; a class
    with fewer rows is taken whole.
    """
    labelled = rows.where(label.isNotNull())
    counts = labelled.groupBy(label.cast("string").alias("label")).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(label.cast("string") == row["label"], min(1.0, per_class / row["count"])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("training")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < share)
