"""Maintenance of the keyed result stores.

The stores hold 32-bit counts as an earlier writer left them; results widen
counts to bigint.  Each function here is a pure DataFrame transformation;
:func:`rewrite_store` publishes a result as a new snapshot so readers see the
old or the new store, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.operators.pairs import entity_tag_totals
from tagtally.operators.words import latest_period_word_counts, word_totals
from tagtally.sinks.keyed import latest_row_per_key, upsert
from tagtally.sinks.versioned import SnapshotTable

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def pair_counts_schema(entity: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(entity, T.StringType()),
            T.StructField("tag", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )


def _widen(store: DataFrame, *keys: str) -> DataFrame:
    return store.select(*keys, F.col("count").cast("bigint").alias("count"))


def upsert_word_totals(games: DataFrame, store: DataFrame) -> DataFrame:
    """Word totals of ``games`` replace the stored rows of those words; others stay."""
    return upsert(_widen(store, "word"), word_totals(games), ["word"])


def upsert_latest_period(games: DataFrame, store: DataFrame) -> DataFrame:
    """Each word's count in its latest batch replaces its stored rows; others stay."""
    latest = latest_period_word_counts(games).select("word", "count")
    return upsert(_widen(store, "word"), latest, ["word"])


def upsert_publisher_tag_totals(games: DataFrame, store: DataFrame) -> DataFrame:
    """(publisher, tag) totals replace stored rows of their key, null tags included."""
    totals = entity_tag_totals(games, "publisher")
    return upsert(_widen(store, "publisher", "tag"), totals, ["publisher", "tag"])


def repair_developer_tag_store(store: DataFrame) -> DataFrame:
    """One current row per (developer, tag) of a store written under ``publisher``.

    The row with the latest updated_at wins; among rows tied on it, the
    larger count.
    """
    named = store.select(
        F.col("publisher").alias("developer"),
        "tag",
        F.col("count").cast("bigint").alias("count"),
        "updated_at",
    )
    return latest_row_per_key(named, ["developer", "tag"], ["updated_at", "count"], ["count", "updated_at"])


def upsert_developer_tag_totals(games: DataFrame, store: DataFrame) -> DataFrame:
    """(developer, tag) totals upserted into the repaired developer store."""
    repaired = repair_developer_tag_store(store).select("developer", "tag", "count")
    return upsert(repaired, entity_tag_totals(games, "developer"), ["developer", "tag"])


def rewrite_store(spark: SparkSession, result: DataFrame, store_dir: str, schema: T.StructType) -> DataFrame:
    """Publish ``result`` as the next snapshot of ``store_dir`` and return it."""
    table = SnapshotTable(spark, store_dir, schema)
    version = (table.latest_version() or 0) + 1
    table.publish(result, version)
    return table.read()


WRAPPED = 2**32


def audit_store(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """(name, tag, stored_rows, stored, counted, finding): a store of totals against a recount, key by key.

    stored: (name, tag, count, updated_at), any number of rows per key; the
    newest counts, ties to the larger, and a negative one has wrapped at 32
    bits.  counted: (name, tag, count), one row per key.  Null names and tags
    are keys, so both sides are grouped together instead of joined.
    """
    newest = F.max(F.struct("updated_at", "count"))["count"].cast("long")
    held = stored.select("name", "tag", "count", "updated_at").groupBy("name", "tag").agg(
        F.count("*").alias("stored_rows"), newest.alias("stored"), F.lit(None).cast("long").alias("counted"))
    held = held.withColumn("stored", F.when(F.col("stored") < 0, F.col("stored") + WRAPPED).otherwise(F.col("stored")))
    fresh = counted.select("name", "tag", F.lit(0).cast("long").alias("stored_rows"), F.lit(None).cast("long").alias("stored"), F.col("count").alias("counted"))
    both = held.unionByName(fresh).groupBy("name", "tag").agg(
        F.sum("stored_rows").alias("stored_rows"), F.max("stored").alias("stored"), F.max("counted").alias("counted"))
    finding = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("counted").isNull(), "orphan")
        .when(F.col("stored") == F.col("counted"), "equal").otherwise("differs")
    )
    return both.withColumn("finding", finding)
