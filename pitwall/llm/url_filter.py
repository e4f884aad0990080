"""URL rules and site lists as one small filter that every task can hold.

A Bloom filter of the listed keys also lets some others pass.  As all keys of the corpus are
known beforehand, those can be found and put into a second filter, the listed keys that it
wrongly holds into a third, and so on until none is left.  Such a cascade answers exactly for
every key of the corpus, in a fraction of the list's size and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Host, path and verdict; a rule holds for the host, its subdomains and all paths that start with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A site is unwanted if one of these words stands alone in its name, between dots or hyphens.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "xxx")
#: A filter of at most this many 64-bit words (16 MB) is sent to every task.
MOST_WORDS = 1 << 21
#: One bit in this many is set in a filter.
SPARSE = 4


@dataclass(frozen=True)
class Level:
    """One Bloom filter: every key sets ``probes`` bits of one 64-bit word."""

    words: DataFrame
    size: int
    probes: int
    seed: int

    def slot(self, key: Column) -> tuple[Column, Column]:
        """The word of a key and the bits that it sets there."""
        draw = F.xxhash64(key, F.lit(self.seed), F.lit("bits"))
        places = [F.pmod(F.shiftright(draw, 6 * i), F.lit(64)).cast("int") for i in range(self.probes)]
        bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
        word = F.pmod(F.xxhash64(key, F.lit(self.seed)), F.lit(self.size)).cast("int")
        return word, reduce(Column.bitwiseOR, bits)

    def passes(self, key: Column) -> Column:
        word, bits = self.slot(key)
        return F.get(self.words.scalar(), word).bitwiseAND(bits) == bits


@dataclass(frozen=True)
class Cascade:
    """Filters that encode, in turn, listed keys and others that the filter before lets pass."""

    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key is listed; exact for all keys that the cascade was built with."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            listed = F.when(level.passes(key), listed).otherwise(F.lit(i % 2 == 1))
        return listed


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade for ``keys(key, listed)``: every key that will be asked for, once each.

    Each filter is sized so that about as many keys pass it wrongly as it encodes.
    """
    encoded, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
    sizes, levels = [encoded.count(), others.count()], []
    while sizes[0]:
        probes = min(10, max(1, math.ceil(math.log(max(sizes[1], 1) / sizes[0], SPARSE))))
        level = _filter(encoded, Level(encoded, -(-sizes[0] * probes * SPARSE // 64), probes, len(levels)))
        levels.append(level)
        wrong = materialize(others.where(level.passes(F.col("key"))), "filter-keys")
        encoded, others, sizes = wrong, encoded, [wrong.count(), sizes[0]]
    return Cascade(tuple(levels))


def _filter(keys: DataFrame, plan: Level) -> Level:
    """The filter of ``keys`` by the sizes of ``plan``; its words are one stored row."""
    if plan.size > MOST_WORDS:
        raise ValueError(f"the list needs a filter of {plan.size * 8} bytes; apply it in several parts")
    word, bits = plan.slot(F.col("key"))
    empty = keys.sparkSession.range(plan.size).selectExpr("cast(id as int) word", "0L bits")
    used = keys.select(word.alias("word"), bits.alias("bits"))
    words = used.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))
    return Level(materialize(row, "filter-words"), plan.size, plan.probes, plan.seed)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host, path = (F.regexp_extract(F.coalesce(rest, F.lit("")), "^([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.translate(host, capitals, capitals.lower()), path


def unwanted_sites(hosts: DataFrame, words: Sequence[str] = UNWANTED) -> DataFrame:
    """The rows of ``hosts(host)`` whose name holds one of ``words`` on its own."""
    return hosts.where(F.col("host").rlike(rf"(?:^|[.-])(?:{'|'.join(words)})(?:[.-]|$)"))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, sites: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules(host, path, verdict)`` allow or block; the longest that fits decides, and of equally
    long ones that with the longer host, or the blocking one.  Where none fits, ``rule`` is null
    and a page is blocked if its host or a domain above it is in ``sites(host)``.  A null URL
    and one without ``://`` have an empty host and path.  Repeated rows each get their own
    result; columns of ``pages`` with these four names are replaced.

    Rules are looked up by the shapes they come in, a number of host labels with a length of
    path, so work grows with the shapes and not with the rules.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path})
    shapes = rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()
    depths = [r[0] for r in sites.select(_labels(F.col("host"))).distinct().collect()]
    domain = lambda labels: F.substring_index("host", ".", -labels)
    names = {
        f"__rule{i}": F.concat(domain(labels), F.substring("path", 1, length))
        for i, (labels, length) in enumerate(sorted(shapes))
    }
    areas = {f"__site{i}": domain(n) for i, n in enumerate(sorted(depths))}

    # All keys that will be asked for: a letter says for what, then comes the rule or site.
    asked = [F.concat(F.lit(kind), F.col(c)) for c in names for kind in "ab"]
    asked += [F.concat(F.lit("s"), F.col(c)) for c in areas]
    kind = F.when(F.col("verdict") == "allow", "a").otherwise("b")
    listed = rules.select(F.concat(kind, "host", "path").alias("key")).union(sites.select(F.concat(F.lit("s"), "host")))
    keyed = parsed.select("host", "path").distinct().withColumns(names | areas)
    corpus = keyed.select(F.explode(F.array(*asked)).alias("key")).distinct() if asked else listed.select("key").limit(0)
    known = corpus.join(listed.distinct().withColumn("listed", F.lit(True)), "key", "left")
    known = known.select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    cascade = build_cascade(materialize(known, "url-keys"))

    def fitting(name: str, kind: str) -> Column:
        host = F.instr(F.concat(name, F.lit("/")), "/")
        order = [F.length(name).alias("length"), host.alias("host"), F.lit(kind).alias("kind"), F.col(name).alias("rule")]
        return F.when(cascade.holds(F.concat(F.lit(kind), F.col(name))), F.struct(*order))

    fits = [fitting(name, kind) for name in names for kind in "ab"]
    site = reduce(Column.__or__, [cascade.holds(F.concat(F.lit("s"), F.col(c))) for c in areas], F.lit(False))
    none = F.lit(None).cast("struct<length:int,host:int,kind:string,rule:string>")
    judged = parsed.withColumns(names | areas).withColumn("__best", F.greatest(*fits, none) if fits else none)
    blocked = F.coalesce(F.col("__best.kind") == "b", site)
    verdict = F.when(blocked, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("__best.rule"), "verdict": verdict}).drop("__best", *names, *areas)


def _rule(host: str, path: str, verdict: str) -> Column:
    return F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[_rule(*rule) for rule in RULES])))
    hosts = pages.select(host_and_path(F.col("url"))[0].alias("host")).distinct()
    return judge_urls(pages, rules, unwanted_sites(hosts)).drop("url")
