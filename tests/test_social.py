"""Social jobs against a plain-Python version of the same rules, on the shared tables."""

import json
import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest

from pitwall.plans import social as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$")


def _posts(root):
    prof = pd.read_parquet(f"{root}/social_profiles.parquet")
    rows = []
    for name, posts in zip(prof["fullName"], prof["latestPosts"]):
        if posts is None:
            continue
        for p in posts:
            if not p["timestamp"]:
                continue
            caption = p["caption"] if p["caption"] is not None else ""
            likes = p["likesCount"] if p["likesCount"] is not None and not pd.isna(p["likesCount"]) else 0
            rows.append({"fullName": name, "timestamp": p["timestamp"], "caption": caption, "likes": int(likes)})
    return pd.DataFrame(rows)


def _polarity(caption, lex):
    tokens = re.findall(r"[a-z]+", "".join(ch for ch in caption if ord(ch) < 128).lower())
    values = []
    for i, tok in enumerate(tokens):
        kind, w = lex.get(tok, (None, None))
        if kind != "word":
            continue
        v = w
        k1 = lex.get(tokens[i - 1], (None, None)) if i >= 1 else (None, None)
        k2 = lex.get(tokens[i - 2], (None, None)) if i >= 2 else (None, None)
        if k1[0] == "intensifier":
            v *= k1[1]
        if k1[0] == "negator" or (k1[0] == "intensifier" and k2[0] == "negator"):
            v *= -0.5
        values.append(v)
    if not values:
        return 0.0
    return max(-1.0, min(1.0, sum(values) / len(values)))


def _life(pol, likes):
    raw = 0.7 * ((pol + 1) / 2 * 10) + 0.3 * min(10.0, max(1.0, math.log1p(likes) / 2))
    return float(np.rint(raw * 10) / 10)


def _expected_scored(root):
    lexdf = pd.read_parquet(f"{root}/sentiment_lexicon.parquet")
    lex = {t: (k, w) for t, k, w in zip(lexdf["token"], lexdf["kind"], lexdf["weight"])}
    posts = _posts(root)
    posts["polarity"] = [_polarity(c, lex) for c in posts["caption"]]
    posts["life_score"] = [_life(p, n) for p, n in zip(posts["polarity"], posts["likes"])]
    return posts


@pytest.mark.parametrize("scale", SCALES)
def test_life_scores_match_plain_rules(spark, scale):
    root = data_dir(scale)
    expected = _expected_scored(root)
    actual = S.life_scores(spark, root).toPandas()
    cols = ["fullName", "timestamp", "likes", "polarity", "life_score"]
    assert_same_rows(actual, expected[cols], cols)


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_scores_match_plain_rules(spark, scale):
    root = data_dir(scale)
    posts = _expected_scored(root)
    roster = pd.read_parquet(f"{root}/driver_roster.parquet")
    alias = {a: code for code, aliases in zip(roster["driver_code"], roster["aliases"]) for a in aliases}
    posts = posts[posts["timestamp"].map(lambda t: bool(ISO.match(t)))].copy()
    posts["driver_abb"] = posts["fullName"].map(lambda n: alias.get(n.lower()) if n is not None else None)
    posts = posts[posts["driver_abb"].notna()]
    posts["year"] = posts["timestamp"].str.slice(0, 4).astype(int)
    posts["month"] = posts["timestamp"].str.slice(5, 7).astype(int)

    def mean1(values):
        m = sum(Decimal(str(v)) for v in values) / len(values)
        return float(m.quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))

    expected = posts.groupby(["year", "month", "driver_abb"])["life_score"].agg(mean1).reset_index()
    actual = S.social_monthly_scores(spark, root).toPandas()
    assert_same_rows(actual, expected, ["year", "month", "driver_abb", "life_score"])


def test_report_round_trip(spark):
    root = data_dir("sf0.01")
    monthly = S.social_monthly_scores(spark, root).toPandas()
    doc = json.loads(S.social_score_report(spark, root).first()["report"])
    assert doc["Status"] == "Success"
    for r in monthly.itertuples():
        assert doc[str(r.year)][str(r.month)][r.driver_abb] == pytest.approx(r.life_score)
    back = S.unnest_social_report(spark, root).toPandas()
    assert_same_rows(back, monthly, ["year", "month", "driver_abb", "life_score"])


def test_unnest_skips_non_objects(spark):
    # a made-up document with extra entries that are not objects
    doc = {"Status": "Success", "2024": {"3": {"AAA": 5.5, "BBB": 7.0}, "note": "x"}, "count": 3}
    df = spark.createDataFrame([(json.dumps(doc),)], "report string")
    rows = sorted(tuple(r) for r in S.unnest_report(df).collect())
    assert rows == [(2024, 3, "AAA", 5.5), (2024, 3, "BBB", 7.0)]


def test_sentiment_rules(spark):
    lex = spark.createDataFrame(
        [("good", "word", 0.6), ("bad", "word", -0.8), ("not", "negator", -0.5), ("very", "intensifier", 1.5)],
        "token string, kind string, weight double",
    )
    caps = spark.createDataFrame(
        [("good",), ("not good",), ("very good",), ("not very good",), ("",), ("nothing here",), ("Very BAD",)],
        "clean_caption string",
    )
    got = {r[0]: r[1] for r in S.caption_polarity(caps, lex).collect()}
    assert got["good"] == pytest.approx(0.6)
    assert got["not good"] == pytest.approx(-0.3)
    assert got["very good"] == pytest.approx(0.9)
    assert got["not very good"] == pytest.approx(-0.45)
    assert got[""] == 0.0 and got["nothing here"] == 0.0
    assert got["Very BAD"] == -1.0


def test_life_score_examples(spark):
    from pitwall.functions.columns import life_score

    df = spark.createDataFrame([(-1.0, 0), (0.0, 0), (1.0, None)], "p double, n bigint")
    assert [r[0] for r in df.select(life_score("p", "n")).collect()] == [0.3, 3.8, 7.3]


SQL_CASES = [
    ("explode_posts", S.explode_posts_query),
    ("resolve_profile_alias", S.resolve_profile_alias),
    ("caption_ascii_clean", S.caption_ascii_clean),
    ("caption_sentiment", S.caption_sentiment),
    ("life_score", S.life_scores),
    ("social_monthly_scores", S.social_monthly_scores),
]
