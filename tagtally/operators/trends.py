"""Tags whose use rises from one hour to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def hour_of(time: str) -> Column:
    """The start of the full UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / (HOUR * 1_000_000)) * HOUR)


def hourly_tags(games: DataFrame) -> DataFrame:
    """(hour, tag) for every tag occurrence that is not null."""
    tags = games.select(hour_of("arrived_at").alias("hour"), F.explode("tags").alias("tag"))
    return tags.where(F.col("tag").isNotNull())


def rising_tags(counts: DataFrame, top: int = 10) -> DataFrame:
    """(hour, rank, tag, count, rise): the tags of each hour that rose most against the hour before.

    counts: (hour, tag, count), one row per hour and tag.  Ties go to the lesser tag.
    """
    # Each count also stands in the next hour, as what that hour is compared with.
    both = counts.select("hour", "tag", "count", F.lit(0).cast("long").alias("before")).unionByName(
        counts.select((F.col("hour") + F.expr("interval 1 hour")).alias("hour"), "tag", F.lit(0).cast("long").alias("count"), F.col("count").alias("before"))
    )
    rises = both.groupBy("hour", "tag").agg(F.sum("count").alias("count"), (F.sum("count") - F.sum("before")).alias("rise"))
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "tag")
    ranked = rises.where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("hour", "rank", "tag", "count", "rise")
