"""Set-based keyed writes.

A keyed upsert puts old and new rows together and keeps, for each key, the new
ones where there are any.  The new rows are computed once.  A null tag is a key
that matches only a null tag and never ends up twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``new`` plus every ``old`` row whose key is not in ``new`` (columns of ``new``).

    Old rows of untouched keys stay exactly as stored, duplicates included.
    Applying the same ``new`` twice gives the same rows.
    """
    both = old.select(*new.columns, F.lit(0).alias("_new")).unionByName(new.withColumn("_new", F.lit(1)))
    newest = F.max("_new").over(Window.partitionBy(*keys))
    return both.withColumn("_newest", newest).where("_new = _newest").select(*new.columns)


def latest_row_per_key(
    df: DataFrame, keys: list[str], order: list[str], values: list[str]
) -> DataFrame:
    """One row per key: the values of the row greatest by ``order`` (compared in turn).

    Null keys form their own groups.  A partial ``max`` runs before the
    shuffle, so a key with many rows sends one candidate per map task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{v}").alias(v) for v in values]
    )


def null_safe_semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has a null-safe match among ``right``'s keys."""
    lhs = left.alias("_l")
    rhs = right.select(*keys).distinct().alias("_r")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    )
    return lhs.join(rhs, cond, "left_semi").select(*[F.col(f"_l.{c}").alias(c) for c in left.columns])


def add_counts(old: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed store with ``delta`` counts added: touched keys summed, others unchanged."""
    touched = null_safe_semi_join(old.select(*keys, "count"), delta, keys)
    summed = (
        touched.unionByName(delta.select(*keys, F.col("count").cast("bigint").alias("count")))
        .groupBy(*keys)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    return upsert(old.select(*keys, F.col("count").cast("bigint").alias("count")), summed, keys)
