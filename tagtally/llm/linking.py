"""Connected groups of similar items, from blocks that similar items share.

Candidate search puts items into blocks such that any two similar items meet
in at least one.  Testing every pair of a block would cost the square of a
large group of copies, so :func:`connect` first tests each item only against
the least item of its blocks, joins what is similar, and afterwards tests just
those pairs of a block that are still in different groups.  The groups are
exactly those of all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import materialise


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (id, component), the least id of each.

    Alternates the two star steps: every node points its larger neighbours,
    then its smaller ones, at the least node it knows.  Each step is a grouped
    minimum and a join, so a node with very many links is never gathered in
    one place.  Items without links do not appear.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, state = materialise(links, "links"), None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialise(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def always(left: Column, right: Column) -> Column:
    return F.lit(True)


def connect(
    members: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    near: Callable[[Column, Column], Column] = always,
    sketches: DataFrame | None = None,
    compatible: Callable[[Column, Column], Column] = always,
) -> DataFrame:
    """Groups of similar items: rows (id, component) for every item that has a partner.

    members: written table of (block, id, code), holding only blocks of two or more items.
    similar: keeps, of candidate pairs (a, b) with a < b, those that are similar.
    near: a cheap condition on two items' codes that similar ones always meet.
    sketches: a table of (id, sketch) with more detail than a code, which only items of split blocks need.
    compatible: a condition on two items' sketches that similar ones always meet.
    """
    hubs = members.groupBy("block").agg(F.min(F.struct("id", "code")).alias("hub"))
    stars = members.join(hubs, "block").where(F.col("hub.id") < F.col("id")).where(near(F.col("hub.code"), F.col("code")))
    stars = stars.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
    stars = materialise(stars, "candidates")
    links = materialise(similar(stars), "similar")
    found = components(links)

    grouped = members.join(found, "id", "left").select("block", "id", "code", F.coalesce("component", "id").alias("component"))
    split = grouped.groupBy("block").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_blocks = materialise(grouped.join(split.select("block"), "block", "left_semi"), "open-blocks")
    detailed = open_blocks.withColumn("sketch", F.lit(None)) if sketches is None else open_blocks.join(sketches, "id")
    left, right = (
        detailed.select("block", F.col("id").alias(x), F.col("component").alias("g" + x), F.col("code").alias("c" + x), F.col("sketch").alias("s" + x))
        for x in "ab"
    )
    rest = left.join(right, "block").where("a < b and ga <> gb").where(near(F.col("ca"), F.col("cb")))
    rest = rest.where(compatible(F.col("sa"), F.col("sb"))).select("a", "b").distinct()
    rest = materialise(rest.join(stars, ["a", "b"], "left_anti"), "candidates")
    if rest.isEmpty():
        return found
    more = materialise(similar(rest), "similar")
    return found if more.isEmpty() else components(links.unionByName(more))
