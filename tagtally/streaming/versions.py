"""The history of each game: every version with the period in which it held.

The store has one row for each game and arrival time: when the version began,
when the next one replaced it, and its documents.  There is one document as a
rule, and several only if different ones arrived at the same moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagtally import schemas
from tagtally.sinks.keyed import null_safe_semi_join
from tagtally.sinks.versioned import ChangelogTable
from tagtally.streaming.jobs import AVAILABLE_NOW, Source, start_query

DOCUMENT = T.StructType([f for f in schemas.GAMES if f.name not in ("game_id", "batch_id", "arrived_at")])
PERIODS = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("documents", T.ArrayType(DOCUMENT)),
])


def history_table(spark: SparkSession, path: str) -> ChangelogTable:
    """The store of periods, one row for each game and time of arrival."""
    return ChangelogTable(spark, path, PERIODS, ["game_id", "valid_from"])


def arrived_versions(games: DataFrame) -> DataFrame:
    """(game_id, valid_from, documents) of newly delivered rows, dealt by game."""
    rows = games.select("game_id", F.col("arrived_at").alias("valid_from"), F.struct(*DOCUMENT.names).alias("document"))
    return rows.repartition("game_id").groupBy("game_id", "valid_from").agg(F.collect_set("document").alias("documents"))


def changed_periods(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The periods that newly arrived versions add or change.

    stored: all periods known of these games.  A version that arrives late
    splits the period it falls into: the earlier part ends where it begins.
    """
    known = stored.select(*PERIODS.names, F.size("documents").alias("held"))
    new = arrived.withColumn("valid_to", F.lit(None).cast("timestamp")).withColumn("held", F.lit(0))
    periods = known.unionByName(new).groupBy("game_id", "valid_from").agg(
        F.array_distinct(F.flatten(F.collect_list("documents"))).alias("documents"),
        F.max("valid_to").alias("ended"), F.max("held").alias("held"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("game_id").orderBy("valid_from"))
    periods = periods.withColumn("valid_to", following)
    same = F.col("valid_to").eqNullSafe(F.col("ended")) & (F.col("held") == F.size("documents"))
    return periods.where(~same).select(*PERIODS.names)


def game_history_job(spark: SparkSession, source: Source, history: ChangelogTable, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Keep every version of each game with its period while the catalog streams in.

    A trigger reads the stored periods of the games it brings and writes those
    that change.  Repeated rows change nothing, and neither does the order of
    delivery or a restart.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        # Versions are kept as they are dealt by game.  Rows kept as they were read would give one task a whole large file.
        arrived = arrived_versions(batch).persist()
        try:
            stored = null_safe_semi_join(history.before(epoch), arrived, ["game_id"])
            history.apply(changed_periods(stored, arrived), epoch)
        finally:
            arrived.unpersist()

    return [start_query(source.games(spark), "append", write, checkpoint, trigger, history)]


def versions(periods: DataFrame) -> DataFrame:
    """One row for each document of the periods: the game's values, valid_from and valid_to."""
    return periods.select("game_id", "valid_from", "valid_to", F.inline("documents")).select(
        "game_id", *DOCUMENT.names, "valid_from", "valid_to"
    )


def catalog_as_of(history: ChangelogTable, moment: datetime) -> DataFrame:
    """The versions that held at a moment, one for each game that had arrived by then."""
    held = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return versions(history.read().where(held))
