"""Allow and block verdicts for web addresses, from fixed and from mined rules.

A fixed rule names a host and the beginning of a path; the longest one that
fits decides.  Where none fits, rules mined from labelled addresses do:
FP-growth finds combinations of address tokens that come with an unwanted
label often enough, and an inverted index from token to rule finds the rules
whose tokens an address holds.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import broadcast_if_small, materialise

# (verdict, host, beginning of the path)
FIXED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A rule needs this many unwanted addresses, however many are labelled.
MIN_ROWS = 20
MIN_CONFIDENCE = 0.5
UNWANTED = "label:unwanted"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host and path: what follows the first ``://`` up to /, ? or #, and then up to ? or #.

    An address that is null or has no ``://`` has an empty host and path.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, r"\A([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return urls.withColumn("host", host).withColumn("path", path)


def fixed_rule(host: Column, path: Column) -> Column:
    """The longest fixed rule that fits, as a struct (rule, verdict); null where none does."""
    chosen = F.lit(None)
    for verdict, rule_host, start in sorted(FIXED_RULES, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        named = F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: labels of its host, parts of its path."""
    hosts = F.transform(F.split(host, r"\."), lambda part: F.concat(F.lit("host:"), part))
    paths = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("path:"), part))
    return F.filter(F.array_distinct(F.concat(hosts, paths)), lambda t: ~t.isin("host:", "path:"))


def mine_rules(labelled: DataFrame, rows: int = MIN_ROWS, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (antecedent, confidence) from addresses with a boolean column ``unwanted``.

    rows is a number of addresses, not a share, so a host's rule does not
    depend on how many addresses of other hosts are labelled.
    """
    parts = with_parts(labelled.where("unwanted is not null"))
    label = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = parts.select(F.concat(tokens(F.col("host"), F.col("path")), label).alias("items"))
    baskets = materialise(baskets, "url-baskets")
    # The miner rounds support times count up; half a row less keeps a rounding error from asking for one more.
    support = min(1.0, (rows - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.where(F.array_contains("consequent", UNWANTED)).select("antecedent", "confidence")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """All columns of pages that do not clash, host, path, rule, verdict and mined_confidence.

    Each distinct address is looked up once, however many pages share it.
    Addresses that no rule fits are allowed.
    """
    index = broadcast_if_small(materialise(rules.withColumn("token", F.array_max("antecedent")), "url-rules"))
    distinct = with_parts(pages.select("url").where("url is not null").distinct())
    found = distinct.select("url", tokens(F.col("host"), F.col("path")).alias("tokens"))
    hits = found.withColumn("token", F.explode("tokens")).join(index, "token")
    hits = hits.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    mined = hits.groupBy("url").agg(F.max("confidence").alias("mined_confidence"))
    judged = with_parts(pages.drop("host", "path", "rule", "verdict", "mined_confidence")).join(mined, "url", "left")
    fixed = fixed_rule(F.col("host"), F.col("path"))
    otherwise = F.when(F.col("mined_confidence").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("rule", fixed["rule"]).withColumn("verdict", F.coalesce(fixed["verdict"], otherwise))
