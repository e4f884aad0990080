"""Loading lists from JSON web endpoints on the cluster, one request per key.

The caller supplies the transport: a picklable function from a key to the response text
(an HTTP client in production).  Requests run inside ``mapInPandas`` on the executors,
so they spread over the key table's partitions; nothing is fetched on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "key string, status string, body string"


def fetch_documents(keys: DataFrame, key_col: str, transport: Callable[[str], str | None]) -> DataFrame:
    """One row per key with the response text and a status (``ok``, ``empty`` or ``failed``).

    A failed request does not fail the job; it is kept with status ``failed``.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key in pdf[key_col].astype(str):
                try:
                    body = transport(key)
                    out.append((key, "ok" if body else "empty", body))
                except Exception:
                    out.append((key, "failed", None))
            yield pd.DataFrame(out, columns=["key", "status", "body"])

    return keys.select(F.col(key_col).cast("string").alias(key_col)).mapInPandas(fetch, FETCH_SCHEMA)


def ingest_json_lists(keys: DataFrame, key_col: str, transport: Callable[[str], str | None], item_schema: str) -> DataFrame:
    """Rows of the JSON arrays returned for each key, parsed with ``item_schema``.

    Responses that are not a JSON array of objects give no rows.
    """
    docs = fetch_documents(keys, key_col, transport).where(F.col("status") == "ok")
    parsed = docs.select("key", F.from_json("body", f"array<struct<{item_schema}>>").alias("_items"))
    return parsed.select("key", F.inline_outer("_items")).where(F.col("key").isNotNull())


def fetch_report(fetched: DataFrame) -> DataFrame:
    """Requests per status."""
    return fetched.groupBy("status").agg(F.count("*").alias("requests"))
