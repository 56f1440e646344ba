"""Views of the catalog itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(games: DataFrame) -> DataFrame:
    """The most recently delivered version of each game (greatest arrived_at).

    ``max_by`` is aggregated partially before the shuffle, so only one
    candidate row per game and map task crosses the network.
    """
    columns = games.columns
    latest = F.max_by(F.struct(*columns), F.col("arrived_at")).alias("row")
    return games.groupBy("game_id").agg(latest).select(*[F.col(f"row.{c}").alias(c) for c in columns])
