"""Judge URLs by block and allow rules on hosts and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import ascii_lower, keeps_underscored, saved
from callscope.operators.lookups import lookup


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digested(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the SHA-256 of ``text`` and its first 32 bits."""
    return df.withColumn(f"{name}_digest", F.sha2(text, 256)).withColumn(f"{name}_short", F.substring(f"{name}_digest", 1, 8))


def _same(one: str, other: str) -> Column:
    """Whether two digests agree, looked for by their first 32 bits."""
    return (F.col(f"{one}_short") == F.col(f"{other}_short")) & (F.col(f"{one}_digest") == F.col(f"{other}_digest"))


@keeps_underscored
def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` from the most specific fitting rule.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  Every distinct host is
    expanded into its suffixes, which meet the hosts of the rules; every distinct
    URL then into these suffixes joined with prefixes of its path, only in the lengths
    that the rules of the suffix have.  Suffixes and expressions meet the rules by the
    first 32 bits of their SHA-256, then the full digests are compared.  The
    longest rule wins, then the one with the longer host; for the same rule
    given twice, ``block`` wins.

    NULL URLs, and those without ``://``, have an empty host and path and get
    ``default``, as do all that no rule fits.  Columns of ``pages`` with the
    names of the new columns are replaced.
    """
    known = (
        rules.groupBy(ascii_lower(F.col("host")).alias("_rule_host"), F.col("path").alias("_rule_path"))
        .agg(F.max(F.col("verdict") == "block").alias("_block"))
        .select(
            F.concat("_rule_host", "_rule_path").alias("_rule"),
            F.length("_rule_host").alias("_host_length"),
            F.when(F.col("_block"), "block").otherwise("allow").alias("_verdict"),
        )
    )
    rule_hosts = rules.groupBy(ascii_lower(F.col("host")).alias("_rule_host")).agg(F.collect_set(F.length("path")).alias("_lengths"))
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
    parts = saved(urls.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path")), "urls")
    names = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(names)), lambda count: F.array_join(F.slice(names, -count, count), "."))
    hosts = parts.groupBy("_host").agg(F.count(F.lit(1)).alias("_urls")).select("_host", "_urls", F.explode(suffixes).alias("_suffix"))
    ruled = (
        _digested(hosts, F.col("_suffix"), "_suffix")
        .join(_digested(rule_hosts, F.col("_rule_host"), "_host_rule"), _same("_suffix", "_host_rule"))
        .groupBy("_host")
        .agg(F.max("_urls").alias("_urls"), F.collect_list(F.struct("_suffix", "_lengths")).alias("_shapes"))
    )
    expanded = (
        lookup(parts, saved(ruled, "ruled-hosts"), "_host", "_urls")
        .select("_url", "_path", F.inline("_shapes"))
        .select("_url", "_path", "_suffix", F.explode("_lengths").alias("_length"))
        .where(F.col("_length") <= F.length("_path"))
    )
    expression = F.concat(F.col("_suffix"), F.substring(F.col("_path"), F.lit(1), F.col("_length")))
    judged = (
        _digested(expanded.select("_url", expression.alias("_expression")), F.col("_expression"), "_expression")
        .join(_digested(known, F.col("_rule"), "_rule"), _same("_expression", "_rule"))
        .groupBy("_url")
        .agg(F.max(F.struct(F.length("_rule"), "_host_length", "_rule", "_verdict")).alias("_best"))
        .select(F.col("_url").alias("_judged"), F.col("_best._rule").alias("_rule"), F.col("_best._verdict").alias("_verdict"))
    )
    new = {"host", "path", "rule", "verdict"}
    return pages.join(judged, F.col(url) == F.col("_judged"), "left").select(
        *[c for c in pages.columns if c not in new],
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_verdict", F.lit(default)).alias("verdict"),
    )
