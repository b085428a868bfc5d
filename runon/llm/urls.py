"""Allow and block rules for URLs, matched by joins on short hashes.

A rule names a host and the start of a path, and fits the host and its subdomains.
A URL is expanded into the host suffixes and path prefixes that some rule could
name; these meet the rules on the first four bytes of their digests, and the full
digest confirms the match. Of all rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that URLs and rules are joined on
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column | str) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; empty if there is no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to the query or fragment; may be empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(row, host, path, rule, verdict)``: one row per row of ``pages``, which ``row`` holds whole.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The longest
    rule (host and path together) wins, then the longer host, then block. A URL
    that no rule fits, a null or malformed one included, gets ``default`` and a
    null rule. A rule without host or path fits nothing; without other rules every URL gets ``default``.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").where(
        "host <> '' AND path <> ''"
    )
    rule = F.concat("host", "path")
    table = rules.select(
        F.left(F.sha2(rule, 256), F.lit(PREFIX_DIGITS)).alias("short"),
        F.sha2(rule, 256).alias("digest"),
        F.struct(
            F.length(rule).alias("length"), F.length("host").alias("host_length"), (F.col("verdict") == "block").alias("blocks"),
            rule.alias("rule"), "verdict",
        ).alias("found"),
    )
    # How many labels and how long a path the rules have: two short lists, whatever the number of URLs.
    labels, lengths = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))), F.sort_array(F.collect_set(F.length("path")))
    ).first()

    named = pages.select(F.struct("*").alias("row"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    if not labels:
        return named.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    suffixes = F.transform(
        F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(F.split("host", r"\."))),
        lambda n: F.array_join(F.slice(F.split("host", r"\."), -n, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")), lambda n: F.left("path", n)
    )
    both = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    expressions = (
        named.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(both).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("own"))
        .withColumn("short", F.left("own", F.lit(PREFIX_DIGITS)))
    )
    decided = (
        expressions.join(table, "short").where("own = digest").groupBy("host", "path").agg(F.max("found").alias("found"))
    )
    return named.join(decided, ["host", "path"], "left").select(
        "row", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
