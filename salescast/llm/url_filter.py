"""Allow and block rules for URLs, matched by hashes of URL expressions.

A URL is expanded into the expressions that could name it in a rule: each suffix
of its host with each leading part of its path. These meet the rules on the first
32 bits of their SHA-256, and the full digest confirms a match, so a rule list
can be of any size and need not hold readable URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _hashed(df: DataFrame, host: str, path: str) -> DataFrame:
    digest = F.sha2(F.concat(host, path), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's, which must start and end
    with a slash. The longest fitting rule decides (of equally long ones, the one
    with the longer host); where none fits, ``rule`` is null and the page is
    allowed. A null URL, or one without ``://``, has an empty host and path.

    URLs are expanded only as deep as the deepest rule goes. Each distinct URL
    is matched once, however many pages share it.
    """
    rules = rules.select("host", "path", "verdict").distinct()
    labels, depth, bad = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1),
        F.count(F.when(~F.col("path").rlike("^/(.*/)?$"), 1))).first()
    if bad:
        raise ValueError("the path of a rule must start and end with a slash")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    suffixes = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {labels or 0})), "
                      "n -> array_join(slice(split(host, '[.]'), -n, n), '.'))")
    prefixes = F.expr(f"transform(sequence(1, least(size(split(path, '/')) - 1, {depth or 0})), "
                      "n -> concat(array_join(slice(split(path, '/'), 1, n), '/'), '/'))")
    expanded = (judged.where("host <> '' AND path LIKE '/%'").select("host", "path").distinct()
                .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes)))
    known = _hashed(rules, "host", "path").select(
        "digest", "short", "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("size"))
    probes = _hashed(expanded, "suffix", "prefix")
    fits = probes.join(known, "short").where(probes["digest"] == known["digest"])
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("length"), "size", "rule", "verdict")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
