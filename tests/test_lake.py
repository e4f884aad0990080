"""The whole lake: stored layers equal the direct builds, reruns replace one race, failures stay alone."""

import glob

import pytest

from pitwall.plans import gold as gold_plan
from pitwall.plans import radio, social


def test_match_report_counts_what_each_driver_found(spark):
    rows = [("A", 1.0, 5, None, "B", 6.5, 1), ("A", None, 7, "C", None, 6.5, 1), ("B", None, None, None, None, None, 0)]
    fields = gold_plan.MATCH_FIELDS
    gold = spark.createDataFrame([(2024, "X", "R", *row) for row in rows], fields)
    got = sorted(tuple(r)[3:] for r in gold_plan.match_report(gold).collect())
    assert got == [("A", 2, 1, 2, 1, 1, 2, 2), ("B", 1, 0, 0, 0, 0, 0, 0)]
    nothing = gold_plan.matched_shares(gold_plan.match_report(gold.limit(0))).collect()
    assert [tuple(r) for r in nothing] == [("social", 0, 0, None), ("radio", 0, 0, None)]
