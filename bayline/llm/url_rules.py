"""Allow and block web addresses by rules on host and path.

A rule names a host and the beginning of a path.  Instead of testing every address
against every rule, each address is expanded into the (host suffix, path prefix)
expressions that a rule could name, and these meet the rules in an equi-join on a
short hash prefix; a full digest then confirms the match.  The list of rules may
therefore be as long as a public block list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    ASCII letters lower-cased; empty for a null address or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column) -> dict[str, Column]:
    """A short hash to join on and the full digest that confirms it."""
    digest = F.sha2(F.concat(host, F.lit("\n"), path), 256)
    return {"__digest": digest, "__short": F.substring(digest, 1, 8)}


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its own
    host and all subdomains when the address's path starts with the rule's path.  The
    longest fitting rule (host and path together) decides; between equally long ones
    the longer host does, then the block.  ``rule`` is its host and path written
    together, null when none fits; the verdict is then ``default``.  Every distinct
    address is judged once, so repeated rows and rows without an address are safe.
    Columns of the input with the new names are replaced.
    """
    rules = rules.select(
        F.lower("host").alias("__rule_host"), F.coalesce("path", F.lit("")).alias("__rule_path"),
        F.col("verdict").alias("__rule_verdict")).where("__rule_host IS NOT NULL").distinct()
    # How many labels and characters the rules have bounds the expressions worth making.
    shape = rules.agg(F.sort_array(F.collect_set(F.size(F.split("__rule_host", r"\.")))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("__rule_path"))).alias("lengths")).first()
    rules = rules.withColumns(_keys(F.col("__rule_host"), F.col("__rule_path")))

    pages = pages.drop("host", "path", "rule", "verdict")
    judged = pages.select(F.col(url_col).alias("__url")).where("__url IS NOT NULL").distinct().withColumns({
        "__host": host_of(F.col("__url")), "__path": path_of(F.col("__url"))})
    labels = F.split("__host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*map(F.lit, shape["labels"])).cast("array<int>"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, shape["lengths"])).cast("array<int>"), lambda n: n <= F.length("__path")),
        lambda n: F.substring(F.col("__path"), F.lit(1), n))
    expressions = (judged.withColumn("__suffix", F.explode(suffixes)).withColumn("__prefix", F.explode(prefixes))
                   .select("__url", F.col("__suffix"), F.col("__prefix"))
                   .withColumns({k.replace("__", "__own_"): v
                                 for k, v in _keys(F.col("__suffix"), F.col("__prefix")).items()}))
    fits = expressions.join(rules, (F.col("__own_short") == F.col("__short"))
                            & (F.col("__own_digest") == F.col("__digest")))
    best = F.max(F.struct(
        F.length("__rule_host") + F.length("__rule_path"), F.length("__rule_host"),
        (F.col("__rule_verdict") == "block").alias("blocks"),
        F.concat("__rule_host", "__rule_path").alias("rule"), F.col("__rule_verdict").alias("verdict")))
    decided = fits.groupBy("__url").agg(best.alias("__best"))
    return (pages.join(decided, F.col(url_col) == F.col("__url"), "left")
            .withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)),
                          "rule": F.col("__best.rule"),
                          "verdict": F.coalesce("__best.verdict", F.lit(default))})
            .drop("__url", "__best"))
