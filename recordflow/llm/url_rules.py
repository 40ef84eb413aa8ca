"""Allow and block rules for web addresses.

A rule names a host and the start of a path, such as ``example.net/en/``. An
address is expanded into every ending of its host at a dot, combined with every
beginning of its path at a slash, which are all the rules that could fit it.
Expressions and rules meet in an equi-join on a short prefix of their SHA-256
digests; the full digests confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PREFIX_DIGITS = 8

_HOST = r"^(?s).*?://([^/?#]*)"
_PATH = r"^(?s).*?://[^/?#]*([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST, 1), F.lit("")),
                       _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``rule, verdict`` rows from pairs such as ``("example.net/en/", "allow")``."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _host_endings(name: Column, most: int) -> Column:
    """The last 1 to ``most`` labels of a host, and no more than it has."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_beginnings(name: Column, most: int) -> Column:
    """The beginnings of a path that end at its first ``most`` slashes."""
    parts = F.split(name, "/")
    counts = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most)))
    return F.transform(F.filter(counts, lambda n: n > 0),
                       lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``
    (``page_id, url``).

    ``rules`` has ``rule, verdict``; a rule is a host, a slash, and nothing more
    or a path that ends in a slash. It fits its host and all subdomains when the
    address's path starts with the rule's. The longest fitting rule decides, and
    among equal rules a block; without one, ``rule`` is null and ``default``
    holds. Null addresses and those without ``://`` have an empty host, which no
    rule fits. Repeated rows are judged alike; other columns are ignored."""
    digest = F.sha2(F.col("rule"), 256)
    listed = rules.select("rule", "verdict", digest.alias("digest"),
                          F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"))
    # No expression needs more labels or slashes than the deepest rule has.
    rule_host = F.substring_index("rule", "/", 1)
    labels, slashes, odd = rules.agg(
        F.max(F.size(F.split(rule_host, r"\."))), F.max(F.size(F.split("rule", "/")) - 1),
        F.count_if(~F.coalesce(F.col("rule").rlike(r"^[^/]+/(.*/)?$"), F.lit(False)))).first()
    if odd:
        raise ValueError("a rule is a host, a slash, and nothing or a path that ends in a slash")
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                         host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    expressions = F.flatten(F.transform(
        _host_endings(F.col("host"), labels or 1),
        lambda h: F.transform(_path_beginnings(F.col("path"), slashes or 0),
                              lambda p: F.concat(h, p))))
    expanded = (parts.select("*", F.explode_outer(expressions).alias("expression"))
                .withColumn("full", F.sha2("expression", 256))
                .withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS)))
    fits = F.when(F.col("full") == F.col("digest"), F.struct(
        F.length("rule").alias("length"), F.col("verdict").alias("verdict"), F.col("rule").alias("rule")))
    return (expanded.join(listed, "prefix", "left")
            .groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
