"""Allow and block rules for URLs, looked up by hashed expressions.

A rule names a host and the beginning of a path.  It fits that host and all of its
subdomains.  Each URL is expanded into the expressions that a rule fitting it could
have: suffixes of its host joined with prefixes of its path.  Expressions meet rules
in an equi-join on a short prefix of their SHA-256 digest, and the full digests are
compared before a rule counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Hexadecimal digits of the digest that the join compares first.
PREFIX_DIGITS = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for a null or without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Decide for each page whether its URL is allowed.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``rules``
    has ``host`` (in lower case), ``path`` and ``verdict`` (``allow`` or
    ``block``); rules with a null are ignored.  The longest rule that fits a URL
    wins, then the one with the longer host, then ``block``.

    Returns ``page_id, host, path, rule, verdict``, with a null ``rule`` and the
    default verdict where none fits, one row per row of ``pages``.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length")
    )
    # The shapes that rules have: one row for each depth of host and length of path in use.
    shapes = sorted((r.labels, r.path_length) for r in rules.select("labels", "path_length").distinct().collect())
    rules = rules.withColumn("rule_digest", _digest(F.col("rule"), F.col("host_length"))).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    host, path = url_parts(F.col("url"))
    pages = pages.groupBy("page_id", "url").agg(F.count("*").alias("rows"))
    pages = pages.select("page_id", "url", "rows", host.alias("host"), path.alias("path")).withColumn("parts", F.split("host", r"\."))
    expressions = F.array(*(_expression(labels, length) for labels, length in shapes)) if shapes else F.array().cast("array<string>")
    pages = pages.withColumn("digest", F.explode_outer(F.array_compact(expressions))).drop("parts")
    pages = pages.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    matched = pages.join(rules, "prefix", "left").withColumn("fits", F.col("digest") == F.col("rule_digest"))
    rank = F.when(F.col("fits"), F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict"))
    best = matched.groupBy("page_id", "url", "rows", "host", "path").agg(F.max(rank).alias("best"))
    best = best.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _digest(expression: Column, host_length: Column) -> Column:
    """Digest of an expression that also says where its host ends."""
    return F.sha2(F.concat_ws(" ", host_length.cast("string"), expression), 256)


def _expression(labels: int, length: int) -> Column:
    """Digest of the last ``labels`` labels of the host with ``length`` characters of path; null if the URL has fewer."""
    suffix = F.array_join(F.slice("parts", -labels, labels), ".")
    digest = _digest(F.concat(suffix, F.substring("path", 1, length)), F.length(suffix))
    return F.when((F.size("parts") >= labels) & (F.length("path") >= length), digest)
