"""Exact and near duplicates against brute force."""

import random
import re

from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from pitwall.llm.simhash import drop_near_duplicates, fingerprint, links, near_duplicates
from tests.llm.conftest import prose


def expected_groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or ""), []).append(r["doc_id"])
    return groups


def check_exact(docs, **options):
    groups = expected_groups(docs.collect())
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = sorted((str(i), least[t], len(ids)) for t, ids in groups.items() for i in ids)
    got = exact_duplicates(docs, **options).collect()
    assert sorted((str(r["doc_id"]), r["keep_id"], r["group_size"]) for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_exact_groups(odd_documents):
    check_exact(odd_documents)


def test_colliding_digests_are_told_apart_by_content(odd_documents):
    check_exact(odd_documents, digest=lambda text: (F.length(text) % 2).cast("string"))


def test_one_row_of_each_text_stays(odd_documents, no_documents):
    kept = drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(expected_groups(odd_documents.collect()))
    assert drop_exact_duplicates(no_documents).count() == 0


def test_links_are_all_pairs_within_the_distance(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    for distance in (1, 2, 3, 4, 5):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance}
        assert {(r["u"], r["v"]) for r in links(frame, distance).collect()} == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 1) for i in range(1, 40)}
    assert len(found) == 61 + 39


def test_near_duplicates(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[20] == group[21] == group[22] == 20
    assert group[23] == group[3] == 3 and group[None] == group[4] == 4
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} >= {1, 3, 4, 20}
    assert near_duplicates(no_documents).count() == 0


def test_one_row_of_each_near_group_stays(spark):
    # Made-up rows: id 5 holds a near copy of 1 and a text of its own, and two copies have no id.
    rows = [(1, prose(1, 80)), (5, prose(1, 80).upper()), (5, prose(2, 70)), (None, prose(4, 90)), (None, prose(4, 90).title())]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"].lower()) for r in kept) == [
        ("1", prose(1, 80)), ("5", prose(2, 70)), ("None", prose(4, 90))
    ]


def test_fingerprint_of_few_words():
    assert fingerprint(b" \n", 3) == 0
    assert fingerprint(b"One\ttwo", 3) == fingerprint(b"one two ", 3) != 0


def test_the_fingerprint_index_is_never_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fp"))
    plan = links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
