"""Profiles, re-keyed totals, top-k reports, previews and result documents.

Top-k per group uses ``row_number() <= k`` over a window; Spark plans a
partial group limit before the shuffle, so each map task sends at most k rows
per group even for a publisher with a very large tag vocabulary.  The global
top-k uses ``orderBy().limit()``, planned as a per-partition top-k merged on
one task that only ever holds k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_profiles(totals: DataFrame, entity: str) -> DataFrame:
    """(<entity>, profile): all (tag, count) entries of an entity, sorted by tag.

    Tags compare in binary code-point order; a null tag sorts first.  The
    input holds one row per (entity, tag), so each profile has one entry per
    tag.
    """
    entry = F.struct(F.col("tag"), F.col("count").cast("bigint").alias("count"))
    return totals.groupBy(entity).agg(F.sort_array(F.collect_list(entry)).alias("profile"))


def rekey_totals(totals: DataFrame, entity: str) -> DataFrame:
    """(<entity>, entry): the entity as key and (tag, count) as value, nothing merged."""
    entry = F.struct(F.col("tag"), F.col("count").cast("bigint").alias("count"))
    return totals.select(entity, entry.alias("entry"))


def top_tags(totals: DataFrame, entity: str, k: int = 5) -> DataFrame:
    """(<entity>, rank, tag, count): each entity's k most used tags.

    Ties by tag ascending; a null tag after every non-null tag of equal count.
    """
    order = Window.partitionBy(entity).orderBy(F.col("count").desc(), F.col("tag").asc_nulls_last())
    ranked = totals.select(entity, "tag", "count", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(entity, "rank", "tag", "count")


def top_words(word_totals: DataFrame, k: int = 20) -> DataFrame:
    """(rank, word, count): the k most frequent words, ties by word ascending."""
    order = [F.col("count").desc(), F.col("word").asc()]
    head = word_totals.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def preview_per_batch(per_batch: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first n rows of each batch in key order (nulls first): a preview, not a top-k."""
    order = Window.partitionBy("batch_id").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = per_batch.withColumn("_row", F.row_number().over(order))
    return numbered.where(F.col("_row") <= n).drop("_row")


def result_documents(totals: DataFrame, entity: str) -> DataFrame:
    """Adds ``document``: the row as a JSON object, null fields left out."""
    doc = F.to_json(F.struct(F.col(entity), F.col("tag"), F.col("count")))
    return totals.select(entity, "tag", "count", doc.alias("document"))
