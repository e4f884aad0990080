"""Quality by weak supervision: rules vote or abstain, and their votes are weighed.

No rule can reject a document alone.  Expectation-maximisation over the vote patterns of all
documents estimates how often each rule votes which way on good and on bad texts; a document
stays if its votes make it probably good.  Everything per document is a SQL expression.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.texts import documents
from pitwall.session import materialize

SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]"
#: A document stays if it is good with at least this probability.
KEEP_AT = 0.5
#: Before any document is seen: the share of good texts, and how often a rule votes
#: (bad, abstain, good) on a good and on a bad one, worth ``PRIOR_WEIGHT`` documents each.
PRIOR_GOOD = 0.85
PRIOR_VOTES = {"good": (0.02, 0.18, 0.80), "bad": (0.50, 0.20, 0.30)}
PRIOR_WEIGHT = 50.0


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the word, symbol and repetition counts of each whole text.

    Words are compared in runs of three by a 64-bit hash.  Sorting the hashes of a text
    brings equal runs together, so the work grows with its length, not with its square.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    step = docs.select(
        docs["doc_id"],
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{SPACE}+")).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    step = step.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, runs).otherwise(F.array().cast("array<bigint>")).alias("runs"),
    )
    # Only texts with a run that occurs twice go on; the others have no repeated word.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i")))
    step = step.withColumn("sorted", F.when(repeats, F.sort_array(placed))).drop("runs")
    twice = F.filter(
        "sorted",
        lambda x, k: (x["run"] == F.get("sorted", k - 1)["run"]) | (x["run"] == F.get("sorted", k + 1)["run"]),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(3), i - a["last"])).alias("words")),
        lambda a: a["words"],
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted")


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``measures``: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    lines, repeated = F.col("n_dup_lines"), F.col("n_repeat_words") / words

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "length": vote(F.col("n_words") >= 80, F.col("n_words") < 20),
        "word_length": vote(letters.between(3, 9), ~letters.between(2, 14)),
        "symbols": vote(symbols < 0.02, symbols > 0.25),
        "symbol_share": vote(F.col("n_symbols") * 50 < F.col("word_chars"), F.col("n_symbols") * 12 > F.col("word_chars")),
        "lines": vote(lines == 0, lines > 2 + words / 40),
        "repeats": vote(repeated < 0.1, repeated > 0.35),
    }


def learn_votes(patterns: dict[tuple[int, ...], int], rounds: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text before any vote, and what each vote of each rule adds to it.

    ``patterns`` counts the documents with the same votes: at most three to the power of the
    number of rules, however many documents there are.
    """
    rules = range(len(next(iter(patterns), ())))
    prior = log(PRIOR_GOOD / (1 - PRIOR_GOOD))
    weigh = lambda good, bad: [{v: log(good[r][v + 1] / bad[r][v + 1]) for v in (-1, 0, 1)} for r in rules]
    weights = weigh([PRIOR_VOTES["good"]] * len(rules), [PRIOR_VOTES["bad"]] * len(rules))
    for _ in range(rounds):
        seen = {k: [[PRIOR_WEIGHT * p for p in PRIOR_VOTES[k]] for _ in rules] for k in PRIOR_VOTES}
        total = {"good": PRIOR_WEIGHT * PRIOR_GOOD, "bad": PRIOR_WEIGHT * (1 - PRIOR_GOOD)}
        for pattern, count in patterns.items():
            good = 1 / (1 + exp(-prior - sum(weights[r][pattern[r]] for r in rules)))
            for kind, share in (("good", good), ("bad", 1 - good)):
                total[kind] += share * count
                for r in rules:
                    seen[kind][r][pattern[r] + 1] += share * count
        rates = {k: [[n / sum(row) for n in row] for row in rows] for k, rows in seen.items()}
        prior, weights = log(total["good"] / total["bad"]), weigh(rates["good"], rates["bad"])
    return prior, weights


def judge(docs: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """Counts, votes and verdict for each row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts under 50 words or with over half their words in repeated
    runs; they never stay, and the votes of the others are weighed among themselves.
    ``quality`` is the probability of a good text and ``kept`` the verdict.  Null and empty
    texts have no words and fail.
    """
    rules = votes()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = measures(docs).withColumn("base_failed", failed)
    counted = materialize(counted.withColumns({f"vote_{name}": vote for name, vote in rules.items()}), "quality-votes")
    names = [f"vote_{name}" for name in rules]
    patterns = counted.where(~F.col("base_failed")).groupBy(*names).count().collect()
    prior, weights = learn_votes({tuple(row[n] for n in names): row["count"] for row in patterns})
    odds = F.lit(prior)
    for name, weight in zip(names, weights, strict=False):
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(weight[0])
    quality = 1 / (1 + F.exp(-odds))
    return counted.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (quality >= keep_at))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, the rules' votes and the verdict."""
    return judge(documents(spark, tables))
