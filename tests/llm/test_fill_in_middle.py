"""Fill-in-the-middle examples against a plain version that walks over each text."""

import hashlib
import re

from pitwall.llm import fill_in_middle as M

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def plain(doc_id, text):
    """The words, form, lengths and output of one text."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(frame):
    found = M.fill_in_middle(frame)
    rows = found.select("*", M.restored(found["output"], found["form"]).alias("text")).collect()
    key = lambda row: (str(row[0]), row[1])
    given = sorted(((r["doc_id"], r["text"] or "") for r in frame.collect()), key=key)
    assert sorted(((r["doc_id"], r["text"]) for r in rows), key=key) == given
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain(r["doc_id"], r["text"])
    return {r["form"] for r in rows}


def test_texts_of_all_kinds_equal_a_plain_version(spark):
    texts = ["one two  three\n", "  a", "\t \r\n", "été — 漢字 \U0001f600 end", "a\x00b \x00", "x<", "P> <S", "a <P> b", " no break\x85\x1c", "<<S", "a >b M>"]
    rows = [(i, texts[i % len(texts)] * (1 + i % 3)) for i in range(400)]
    assert check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == {"plain", "psm", "spm"}


def test_odd_documents(odd_documents, no_documents):
    check(odd_documents)
    assert M.fill_in_middle(no_documents).count() == 0
