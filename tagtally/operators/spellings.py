"""Pair counts with the spellings of a name merged.

Names are the same when they are equal without outer spaces, with single
spaces, and with A to Z in lower case.  Each group is shown in the spelling that
most pairs use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(name: Column | str) -> Column:
    """What all spellings of a name have in common."""
    return F.translate(F.btrim(F.regexp_replace(name, " +", " "), F.lit(" ")), UPPER, LOWER)


def shown_spellings(counts: DataFrame, column: str) -> DataFrame:
    """(spelling, shown): the elected spelling for each value of a column that is not null.

    counts: pair counts.  Ties go to the least spelling.
    """
    used = counts.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.sum("count").alias("n"))
    best = used.groupBy(plain("spelling").alias("plain")).agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("shown"))
    return used.select("spelling", plain("spelling").alias("plain")).join(best, "plain").select("spelling", "shown")


def merged_counts(counts: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """Pair counts under the shown spellings (one table of spelling and shown for each column); a null stays a key."""
    for column, shown in spellings.items():
        counts = counts.join(shown.withColumnRenamed("spelling", column), column, "left").drop(column).withColumnRenamed("shown", column)
    return counts.groupBy(*spellings).agg(F.sum("count").alias("count"))
