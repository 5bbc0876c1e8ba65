"""URL allow and block lists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the host suffixes and path prefixes that some rule could have. These meet
the rules in an equi-join on a short hash prefix; the full digest confirms a match, and the longest
matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the page filter: host and path prefix, and what happens to the pages under them.
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Hexadecimal digits of the digest that the join compares first.
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty when it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def keyed_rules(rules: DataFrame) -> DataFrame:
    """``rule`` and ``rule_verdict`` with the digest, and the shape that an expression must have to match."""
    host, path = F.substring_index("rule", "/", 1), F.regexp_extract("rule", r"^[^/]*(.*)$", 1)
    return rules.where(F.col("rule").isNotNull()).select(
        "rule",
        F.col("verdict").alias("rule_verdict"),
        F.sha2("rule", 256).alias("rule_digest"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of every row with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``rule`` (host, then path prefix) and ``verdict``. A rule covers its host and all
    subdomains where the path starts with its own; the longest rule wins, between equals the one
    with the longer host. Without a match the rule is NULL and the verdict ``default``. Repeated rows
    and NULL URLs are judged like any other.
    """
    known = keyed_rules(rules)
    # The shapes are small whole numbers: however many rules there are, there are few of these.
    shapes = sorted((r.labels, r.path_length) for r in known.select("labels", "path_length").distinct().collect())
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(*keep, host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    labels = F.size(F.split("host", r"\."))
    expressions = F.array(F.lit(None).cast("string"), *(
        F.when((labels >= n) & (F.length("path") >= length), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)))
        for n, length in shapes
    ))
    expanded = rows.withColumn("expression", F.explode(F.array_distinct(expressions))).withColumn("digest", F.sha2("expression", 256))
    same_prefix = F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    matched = expanded.join(known, same_prefix & (F.col("digest") == F.col("rule_digest")), "left")
    longest = F.max(F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), (-F.col("path_length")).alias("host_first"), "rule", "rule_verdict",
    ))).alias("best")
    return matched.groupBy("row", *keep, "host", "path").agg(longest).select(
        *keep, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged by the page filter's rules."""
    rules = spark.createDataFrame(list(PAGE_RULES), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules, keep=("page_id",))
