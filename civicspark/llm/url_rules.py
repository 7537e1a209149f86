"""URL filtering by host and path rules.

Every distinct host and path is expanded into expressions: each suffix of the host at a dot, joined
with each beginning of the path that is as long as some rule's path. Expressions meet the rules by an
equi-join on a short prefix of their SHA-256, the full digests confirm the match, and the longest
rule decides.

Defined results: a null URL or one without ``://`` has an empty host and path; where no rule fits,
the verdict is ``default``; of equally long rules the longer host wins, then ``block``. Columns of the pages
called ``host``, ``path``, ``rule`` or ``verdict`` stay, and the new ones get the next free name (``host_2``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.columns import free_names

HASH_PREFIX_DIGITS = 8
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and
    all subdomains if the URL's path starts with the rule's path.
    """
    lengths = F.array(*[F.lit(r[0]) for r in rules.select(F.char_length("path")).distinct().orderBy(F.char_length("path")).collect()])
    located = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.transform(
        F.filter(lengths.cast("array<int>"), lambda n: n <= F.char_length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(beginnings, lambda p: F.concat(s, p))))
    expanded = (
        located.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.left("digest", F.lit(HASH_PREFIX_DIGITS)))
        .drop("expression")
    )
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.col("verdict").alias("ruled")
    ).withColumn("rule_digest", F.sha2("rule", 256))
    listed = listed.withColumn("short", F.left("rule_digest", F.lit(HASH_PREFIX_DIGITS)))
    rank = F.struct(F.length("rule").alias("n"), "host_length", (F.col("ruled") == "block").alias("blocks"), "rule", "ruled")
    decided = (
        expanded.join(listed, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.ruled").alias("verdict"))
    )
    results = [F.col("host"), F.col("path"), F.col("rule"), F.coalesce("verdict", F.lit(default))]
    names = free_names(pages.columns, "host", "path", "rule", "verdict")
    return located.join(decided, ["host", "path"], "left").select(
        *[F.col("page")[c].alias(c) for c in pages.columns], *[result.alias(name) for result, name in zip(results, names)]
    )
