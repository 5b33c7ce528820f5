"""Filter pages by listed hosts and paths: a Bloom filter first, an exact join for its hits.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains.  The rules' canonical keys (host and directory) are kept in a
blocked Bloom filter: each key sets a few bits of a single 64-bit block, so a
lookup reads one number.  A url is looked up under each of its parent hosts and
directories.  Only the possible hits, a small share of most crawls, become rows
of the exact join, which removes false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# The filter never takes more than this many 64-bit blocks (1 MB); longer lists only get more false positives.
MAX_BLOCKS = 1 << 17

# (action, host, path) rules of the page filter.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(action, rule_host, rule_path) rows."""
    rows = [F.struct(F.lit(a).alias("action"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"))
            for a, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Four bits of a block, from six bits each of a second hash."""
    h = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(63).cast("int"))
            for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_blocks(keys: DataFrame, n_keys: int) -> list[int]:
    """The filter's blocks for a one-column table of keys; their number is a power of two up to ``MAX_BLOCKS``."""
    blocks = min(MAX_BLOCKS, 1 << max(0, (n_keys * BITS_PER_KEY // 64)).bit_length())
    key = F.col(keys.columns[0])
    filled = keys.groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
    found = {r["block"]: r["bits"] for r in filled.toLocalIterator()}
    return [found.get(k, 0) for k in range(blocks)]


def filter_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge every row's url: page_id, host, path, rule and verdict.

    ``rules`` has the columns action, rule_host and rule_path.  Of several
    rules that fit, the one with the longest host and path decides (of equal
    ones the last in order of host, path and action); ``rule`` is its host and
    path, NULL if none fits, which gives ``default``.  A NULL url, or one
    without ``://``, has an empty host and path.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    rules = rules.where("rule_host is not null and rule_path is not null").withColumn(
        "key", F.concat("rule_host", F.regexp_extract("rule_path", "^(.*/)?", 0)))
    size = rules.agg(F.count("*"), F.max(F.size(F.split("rule_host", r"\."))),
                     F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    n_rules, labels, depth = size[0], size[1] or 1, size[2] or 0
    blocks = bloom_blocks(rules.select("key"), n_rules)

    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # No rule has more host labels or directories than these, so shorter lookups miss none.
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), F.size(F.split("host", r"\.")))),
                        lambda n: F.array_join(F.slice(F.split("host", r"\."), 0 - n, n), "."))
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(0), F.least(F.lit(depth), F.size(parts) - 1)),
                          lambda n: F.when(n == 0, F.lit("")).otherwise(
                              F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda p: F.concat(h, p))))
    table = F.lit(blocks).cast("array<bigint>")

    def listed(key: Column) -> Column:
        return F.get(table, _block(key, len(blocks)).cast("int")).bitwiseAND(_bits(key)) == _bits(key)

    hits = urls.select("host", "path", F.explode(F.filter(keys, listed)).alias("key"))
    exact = hits.join(rules, "key").where(F.col("path").startswith(F.col("rule_path")))
    name = F.concat("rule_host", "rule_path")
    best = exact.groupBy("host", "path").agg(F.max(F.struct(
        F.length(name).alias("length"), F.col("rule_host"), F.col("rule_path"), F.col("action"))).alias("best")).select(
        F.col("host").alias("hit_host"), F.col("path").alias("hit_path"),
        F.concat("best.rule_host", "best.rule_path").alias("rule"), F.col("best.action").alias("action"))
    same = (F.col("host") == F.col("hit_host")) & (F.col("path") == F.col("hit_path"))
    return urls.join(best, same, "left").select("page_id", "host", "path", "rule",
                                                F.coalesce("action", F.lit(default)).alias("verdict"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Judge the url of every page by ``PAGE_RULES``; pages that no rule fits are allowed."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"),
                       rule_table(spark, PAGE_RULES))
