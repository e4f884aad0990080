"""Team-radio audio clips to transcripts with a caller-supplied speech model.

Clips are read as binary files (or any table with a path and bytes); each partition
builds the model once through ``model_factory`` and transcribes its clips in turn inside
``mapInPandas``.  A clip that fails or yields empty text is kept with its status and
counted, never silently dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSCRIPT_SCHEMA = "path string, transcript string, status string"


def read_clips(spark: SparkSession, folder: str, glob: str = "*.mp3") -> DataFrame:
    """Audio files of ``folder`` as (path, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def transcribe_clips(clips: DataFrame, model_factory: Callable[[], Callable[[bytes], str]]) -> DataFrame:
    """One row per clip: its transcript and ``ok``, ``empty`` or ``failed``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    text = model(bytes(content)) if content is not None else None
                    status = "ok" if text and text.strip() else "empty"
                except Exception:
                    text, status = None, "failed"
                out.append((path, text if status == "ok" else None, status))
            yield pd.DataFrame(out, columns=["path", "transcript", "status"])

    return clips.select("path", "content").mapInPandas(run, TRANSCRIPT_SCHEMA)


def transcription_counts(transcribed: DataFrame) -> DataFrame:
    """One row: clips transcribed, empty and failed."""
    return transcribed.agg(
        F.count_if(F.col("status") == "ok").alias("transcribed"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
