"""Document quality from boosted trees over statistics of the whole text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.boosting import BoostedTrees
from pitwall.llm.texts import documents, map_texts, training_share

#: Most rows of each label that a fit takes, about; a larger table gives a sample.
ROWS_PER_LABEL = 8_000
#: A document scored below this is rejected.
KEEP_AT = 0.3

_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t\n\r\v\f",
    b".,;:?'\"()-",
    b"!",
    b"#*$%&<>",
    b"|",
    b"\n",
    bytes(range(128, 256)),
]
_KIND = np.array([[b in kind for kind in _KINDS] for b in range(256)], float)


def statistics(text: bytes) -> list[float]:
    """Shape of a UTF-8 text: kinds of characters, word lengths and what repeats."""
    words = text.split()
    n, size = len(words), max(1, len(text))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)),
        *(kinds / size),
        kinds[5] / max(1, n),
        kinds[6] / max(1, n),
        kinds[7] / max(1, n),
        (size - kinds[3]) / max(1, n),
        len(set(words)) / max(1.0, n) ** 0.8,
        sum(map(eq, words, words[1:])) / max(1, n - 1),
        sum(map(eq, words, words[2:])) / max(1, n - 2),
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        len(set(lines)) / max(1, len(lines)),
        max(map(len, words), default=0),
    ]


def _statistics(texts: list[bytes]) -> list[list]:
    return [[statistics(text) for text in texts]]


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> BoostedTrees:
    """Learn ``labels(doc_id, quality)`` from whole texts of ``docs(doc_id, text)``.

    Takes all labelled rows up to about ``rows_per_label`` of each label, and a sample by
    hash of ``doc_id`` beyond.  Their statistics, not their texts, come to the driver.  A
    document with several labels counts with each; null labels are left out.  Without any
    label every text scores one half.
    """
    chosen = training_share(labels.select("doc_id", "quality"), F.col("quality"), rows_per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample
    rows = map_texts(texts, _statistics, "x array<double>", keep=["doc_id", "quality"]).orderBy("doc_id", "quality").collect()
    x = np.array([r["x"] for r in rows]) if rows else np.zeros((0, len(statistics(b""))))
    return BoostedTrees().fit(x, np.array([r["quality"] for r in rows], float))


def quality_scores(docs: DataFrame, model: BoostedTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the ``score`` of each document: the probability of good quality.

    Null and empty texts are scored like any other, from statistics that are all zero.
    """
    return map_texts(docs, lambda texts: [model.predict(np.array(_statistics(texts)[0]))], "score double", keep=keep)


def drop_low_quality(docs: DataFrame, model: BoostedTrees, keep_at: float = KEEP_AT) -> DataFrame:
    """The documents whose text scores ``keep_at`` or more, all columns kept."""

    @F.pandas_udf("double")
    def score(texts):
        return pd.Series(model.predict(np.array([statistics((t or "").encode()) for t in texts])))

    return docs.where(score(docs["text"]) >= keep_at)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal shares, by CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels outside the share that is held out to measure the model."""
    return spark.read.parquet(f"{tables}/labels.parquet").where(~in_fold(5, 0))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, and 1 if it is good enough to keep, else 0.

    ``held_out`` marks the fifth of the documents whose labels the model never sees.
    """
    docs = documents(spark, tables)
    model = fit_quality_model(docs, training_labels(spark, tables))
    return quality_scores(docs, model).select(
        "doc_id",
        F.coalesce(in_fold(5, 0), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_AT).cast("int").alias("predicted"),
    )
