"""The whole pipeline over small tables."""

from pathlib import Path

import corpus_pipeline
from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.session import checkpoint_root
from tests.conftest import data_dir


def _tables(spark) -> set[Path]:
    return set(Path(checkpoint_root(spark)).glob("streams/*"))


def test_windows_hold_whole_texts_and_nothing_else_stays(spark):
    root = data_dir("sf0.001")
    before = _tables(spark)
    pieces = corpus_pipeline.run(spark, root).toPandas()
    (left,) = _tables(spark) - before
    assert left.name.startswith("best-fit-packing")
    texts = pieces.sort_values(["doc_id", "doc_start"]).groupby("doc_id")["text"].agg("".join)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    first = drop_exact_duplicates(documents).toPandas().set_index("doc_id")["text"]
    assert set(texts.index) <= set(first.index) and len(texts) > len(first) / 2
    same = texts[[text == first[i] for i, text in texts.items()]]
    assert same.is_unique and len(same) > len(texts) / 2  # the others had personal data
    assert not pieces["text"].str.contains(r"[a-z]@[a-z]+\.com\b").any()
    assert pieces.groupby("bin_id")["length"].sum().max() <= 8192


def test_no_documents(spark, tmp_path):
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
