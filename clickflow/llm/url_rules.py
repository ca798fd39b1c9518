"""URL rules held in a cascade of Bloom filters.

A rule names a host and a folder, like ``example.com/en/``; it fits the host
and its subdomains below that folder, and the longest fitting rule decides.
All keys that a corpus's addresses could match are known beforehand, so the
filters can be made exact: the first holds the listed keys, the second those
other keys that the first takes for listed, the third the listed keys that the
second takes for such, and so on until no mistake is left.  Addresses are then
judged where they are read, without a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import bit_table, holds, let, probes
from clickflow.session import checkpoint_root

#: Size of each filter, in 64-bit numbers.  With under 16 bits for a key, rules
#: are joined instead.
LONGS = 1 << 15
PROBES = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty for a
    null or an address without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """All rules of up to ``labels`` host labels and ``depth`` slashes that
    would fit an address."""
    def joined(parts: Column, sep: str) -> Column:
        return F.array_join(parts, sep)

    parts, folders = F.split(host, r"\."), F.split(path, "/")
    hosts = let(parts, lambda p: F.transform(
        F.sequence(F.lit(1), F.least(F.size(p), F.lit(labels))),
        lambda n: joined(F.slice(p, -n, n), ".")))
    paths = let(folders, lambda f: F.when(F.size(f) < 2, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.least(F.size(f) - 1, F.lit(depth))),
                    lambda n: F.concat(joined(F.slice(f, 1, n), "/"), F.lit("/")))))
    return F.when(path.startswith("/"), let(paths, lambda ps: F.flatten(F.transform(
        hosts, lambda h: F.transform(ps, lambda p: F.concat(h, p)))))).otherwise(
        F.array().cast("array<string>"))


def _hashed(key: Column, level: int) -> Column:
    return F.xxhash64(key, F.lit(level))


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Column] | None:
    """Filters that tell the listed keys from all other keys of ``universe``.
    Both have the column ``key``, without repeats.  None if a filter would be
    too full."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[Column] = []
    n = inside.count()
    while n:
        if n * 16 > LONGS * 64:
            return None
        hashed = _hashed(F.col("key"), len(levels))
        levels.append(bit_table(inside.select(
            F.explode(F.array(*probes(hashed, LONGS, PROBES))).alias("position")), LONGS))
        mistaken = (outside.select("key", levels[-1].alias("_bits"))
                    .where(let(F.col("_bits"), lambda b: holds(b, hashed, LONGS, PROBES)))
                    .select("key").checkpoint())
        inside, outside, n = mistaken, inside, mistaken.count()
    return levels


def listed_in(key: Column, levels: list[Column]) -> Column:
    """Whether a key of the universe is listed: the first filter that lacks it
    tells, or the last one if none does."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        lacks = ~holds(levels[level], _hashed(key, level), LONGS, PROBES)
        found = F.when(lacks, F.lit(level % 2 == 1)).otherwise(found)
    return found


def _rules_by_join(parsed: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each row for lists too long for filters."""
    rows = parsed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    best = (rows.select("row", F.explode(keys).alias("key")).join(rules, "key")
            .groupBy("row").agg(F.max(F.struct(F.length("key").alias("n"), F.col("key").alias("rule"),
                                               F.col("action").alias("verdict"))).alias("best")))
    return rows.join(best, "row", "left").drop("row")


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Verdict on every address of ``pages`` (page_id, url): page_id, host,
    path, rule (the longest that fits, else null) and verdict (the rule's, or
    ``default``).  ``rules`` maps ``host/folder/`` to ``allow`` or ``block``.
    Null addresses and those without ``://`` fit no rule.  Repeated rows are
    judged alike; other columns are ignored."""
    spark = pages.sparkSession
    checkpoint_root(spark)
    for rule, action in rules.items():
        if "/" not in rule or not rule.endswith("/") or action not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule} {action}")
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    depth = max((r.count("/") for r in rules), default=1)
    host, path = host_and_path(F.col("url"))
    keys = candidate_keys(F.col("host"), F.col("path"), labels, depth)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    universe = parsed.select(F.explode(keys).alias("key")).distinct().checkpoint()
    listed = spark.createDataFrame(list(rules.items()), "key string, action string")
    cascades = {action: build_cascade(universe, listed.where(F.col("action") == action)
                                      .select("key")) for action in ("allow", "block")}

    def fitting(action: str) -> Column:
        """The longest listed key of one action, as (length, rule, verdict)."""
        levels = [F.col(f"_{action}_{i}") for i in range(len(cascades[action]))]
        return F.array_max(F.transform(
            F.filter(keys, lambda k: listed_in(k, levels)),
            lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"),
                               F.lit(action).alias("verdict"))))

    if None in cascades.values():
        found = _rules_by_join(parsed, keys, listed)
    else:
        filters = [bits.alias(f"_{action}_{i}") for action, levels in cascades.items()
                   for i, bits in enumerate(levels)]
        found = parsed.select("*", *filters).select(
            "page_id", "host", "path",
            F.greatest(fitting("allow"), fitting("block")).alias("best"))
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
