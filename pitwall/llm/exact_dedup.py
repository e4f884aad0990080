"""Exact deduplication of texts that survives very large groups of copies.

Copies are combined three times, each time by whole text: within each input partition before
anything moves, then per digest and salt, so that a digest held by very many partitions is
spread over ``SALTS`` tasks, then per digest over what the salts have left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.texts import documents
from pitwall.session import materialize

#: Tasks over which the copies of one text are spread at first.
SALTS = 8


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_groups(texts: DataFrame) -> DataFrame:
    """One row per different ``content`` of ``texts(doc_id, digest, content)``.

    Returns ``digest``, ``content``, ``keep_id`` (smallest ``doc_id``) and ``group_size``.
    Grouping by the whole content beside its digest keeps apart texts whose digests collide.
    """
    salted = texts.groupBy("digest", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"), "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Dealt by digest alone, so that texts with one digest can also be counted in place.
    return (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` the row that stays in its place.

    Returns ``doc_id``, ``digest`` (of the normalised text), ``keep_id``, ``group_size`` and
    ``kept``.  Of equal texts that with the smallest ``doc_id`` stays; null and empty texts
    are equal.  A null ``doc_id`` stays only if its whole group has none.  Rows that repeat
    both id and text share one verdict.
    """
    texts = docs.select("doc_id", normalised(docs["text"]).alias("content")).select(
        "doc_id", digest(F.col("content")).alias("digest"), "content"
    )
    # Only a digest that different texts share needs their content to tell the groups apart.
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = text_groups(texts).withColumn("content", F.when(shared, F.col("content")))
    groups = materialize(groups, "exact-groups")
    if groups.where("content is not null").isEmpty():
        found = texts.select("doc_id", "digest").join(groups.drop("content"), "digest")
    else:
        same = (texts["digest"] == groups["digest"]) & (
            groups["content"].isNull() | (groups["content"] == texts["content"])
        )
        found = texts.join(groups, same).select("doc_id", texts["digest"], "keep_id", "group_size")
    return found.select("doc_id", "digest", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept.

    Of rows that repeat both id and text one stays, whichever Spark meets first.
    """
    kept = exact_duplicates(docs).where("kept").groupBy("doc_id", "digest").count()
    kept = materialize(kept.withColumnsRenamed({"doc_id": "id", "digest": "hash"}), "exact-kept")
    rows = docs.withColumn("__digest", sha256(normalised(docs["text"])))
    stay = rows.join(kept, (rows["__digest"] == kept["hash"]) & rows["doc_id"].eqNullSafe(kept["id"]), "left_semi")
    if not kept.where("count > 1").isEmpty():
        stay = stay.dropDuplicates(["doc_id", "__digest"])
    return stay.drop("__digest")


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of equal texts, the document kept of it and the text's SHA-256."""
    found = exact_duplicates(documents(spark, tables))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
