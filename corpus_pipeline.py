"""A training corpus from raw documents: filter, deduplicate, redact and pack.

Each stage works on what the one before kept and returns the columns of the documents; the
last returns the packed windows, piece by piece with their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.llm.packing import pack_texts
from pitwall.llm.personal_data import redact
from pitwall.llm.quality_model import drop_low_quality, fit_quality_model, training_labels
from pitwall.llm.simhash import drop_near_duplicates
from pitwall.llm.texts import documents
from pitwall.session import materialize, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose quality the trees score below the keeping mark."""
    return drop_low_quality(docs, fit_quality_model(docs, training_labels(spark, tables)))


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are three bits apart or fewer."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts into training windows, sources kept apart."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_first_copies),
    ("simhash near-dedup", keep_first_near_copies),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it.

    Only the last result stays: what a stage stored on its way goes when its result is written,
    and that result when the next one is.  An empty table gives no windows, and rows without text
    have no piece in them.
    """
    docs, spent = documents(spark, tables), []
    for name, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
            result = made.pop()
            made += spent
        spent = [result]
    return docs
