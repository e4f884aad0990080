"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model that learns from them can complete text between a beginning and an end.  Each Arrow
batch is handled by whole columns: texts become lists of words, the words are laid out flat
beside the number of their text, and their places in the text decide which piece they join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.texts import bounded_runs, documents
from pitwall.session import ensure_worker_imports

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are cut; of 100 that are, so many start with the suffix.
CUT, SUFFIX_FIRST = 50, 80
SEED = 42

_SPACE = r"\x20\x09-\x0D"
_WORD = rf"[{_SPACE}]*[^{_SPACE}]+"
#: No UTF-8 text holds this byte, so it can mark where a word ends.
_END = b"\xff"


def _units(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The words of all texts in a row, the text and the place of each, and the words of each text.

    A word begins with the white space before it; white space at the end of a text stands alone.
    """
    marked = pc.replace_substring_regex(texts, f"({_WORD})", b"\\1" + _END)
    lists = pc.split_pattern(marked, _END)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    place = pc.subtract(pa.array(np.arange(len(flat))), pc.take(pc.cast(lists.offsets, pa.int64()), parent))
    # The last word's mark leaves an empty string behind, and so does an empty text.
    full = pc.greater(pc.binary_length(flat), 0)
    at = pa.StructArray.from_arrays([parent, place], ["text", "place"]).filter(full)
    counts = np.bincount(at.field("text").to_numpy(), minlength=len(texts))
    return flat.filter(full), at, pa.array(counts)


def _joined(units: pa.Array, parent: pa.Array, role: pa.Array, texts: int) -> pa.Array:
    """The units whose ``role`` is true, joined for each text."""
    counts = np.bincount(parent.filter(role).to_numpy(), minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(role)), b"")


def cut_texts(texts: pa.Array, draws: list[pa.Array]) -> list[pa.Array]:
    """Number of words, form, characters of prefix and middle, and output of each text.

    ``texts`` are binary UTF-8 and ``draws`` four columns of whole numbers: the first two
    choose where to cut, the third whether and the fourth in which order.
    """
    h1, h2, h3, h4 = (d.to_numpy() for d in draws)
    units, at, n = _units(texts)
    ends = n.to_numpy() + 1
    a, b = pa.array(np.minimum(h1 % ends, h2 % ends)), pa.array(np.maximum(h1 % ends, h2 % ends))
    parent, place = at.field("text"), at.field("place")
    in_prefix = pc.less(place, pc.take(a, parent))
    in_suffix = pc.greater_equal(place, pc.take(b, parent))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    prefix, middle, suffix = (_joined(units, parent, role, len(texts)) for role in (in_prefix, in_middle, in_suffix))

    special = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE]))
    plain = pc.or_(pc.or_(special, pc.equal(n, 0)), pa.array(h3 % 100 >= CUT))
    spm = pa.array(h4 % 100 < SUFFIX_FIRST)
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    p, s, m = (pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    nothing = pa.scalar(b"")
    suffix_first = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    prefix_first = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    output = pc.if_else(plain, texts, pc.if_else(spm, suffix_first, prefix_first))
    sizes = [pc.cast(pc.utf8_length(piece.view(pa.string())), pa.int64()) for piece in (prefix, middle)]
    return [n, form, *[pc.if_else(plain, None, size) for size in sizes], output.view(pa.string())]


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each row.

    ``form`` is ``psm`` or ``spm`` by the order of prefix, suffix and middle in ``output``.
    It is ``plain``, with the text as it was and no lengths, for texts not chosen, empty ones
    and those that already hold a marker.  The choice depends on ``seed`` and ``doc_id`` only,
    so repeated ids are cut alike and a null id counts as an empty one.  A null text is empty.
    """
    ensure_worker_imports(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text")
    source = docs.select("doc_id", *draws, text)
    schema = source.select("doc_id").schema.add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_runs(batch):
                ids, *draws, texts = part.columns
                yield pa.RecordBatch.from_arrays([ids, *cut_texts(texts, draws)], schema.names)

    return source.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, put together again from an output and its form."""
    pieces = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    psm, spm = (F.concat(*[F.get(pieces, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_examples(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is cut, with digests of the example and of the text restored from it."""
    found = fill_in_middle(documents(spark, tables))
    digests = {"output_sha256": F.col("output"), "restored_sha256": restored(F.col("output"), F.col("form"))}
    hashed = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashed)
