"""(entity, tag) pairs of accepted games, their counts and the rejected games.

A game is expanded into the cross product of its entity names (developers or
publishers) and its tags, duplicates included.  Before that, a game listing a
blank developer is dropped, and a game the expansion cannot handle is
rejected with a reason (see :mod:`tagtally.functions.guards`).  Pairs whose
entity name is exactly ``""`` are dropped; blank and null tags stay as keys.

The blank-entity filter sits between the two explodes, so blank names never
multiply by the tag count.  Counting is a partial plus final hash aggregate:
a hot publisher on a tenth of the rows pre-aggregates inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.guards import has_blank, rejection_reason

ENTITIES = ("developer", "publisher")


def _check(entity: str) -> None:
    if entity not in ENTITIES:
        raise ValueError(f"entity must be one of {ENTITIES}, not {entity!r}")


def drop_blank_developer(games: DataFrame, guard: str = "developer") -> DataFrame:
    """Rows whose ``guard`` array has no element exactly ``""``; columns unchanged."""
    return games.where(~has_blank(guard))


def with_rejection(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """Games after the blank-developer drop, with a ``reason`` column (null = accepted)."""
    _check(entity)
    return drop_blank_developer(games, guard).withColumn("reason", rejection_reason(entity))


def rejected_games(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """(game_id, batch_id, arrived_at, reason) of games set aside for this entity."""
    marked = with_rejection(games, entity, guard)
    return marked.where(F.col("reason").isNotNull()).select(
        "game_id", "batch_id", "arrived_at", "reason"
    )


def accepted_games(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """Games that pass the blank-developer drop and are not rejected."""
    _check(entity)
    return drop_blank_developer(games, guard).where(rejection_reason(entity).isNull())


def expand_pairs(accepted: DataFrame, entity: str, carry: tuple[str, ...] = ("game_id", "batch_id")) -> DataFrame:
    """Cross product of entity names and tags of already accepted rows."""
    names = accepted.select(*carry, F.explode(entity).alias(entity), "tags").where(
        F.col(entity) != ""
    )
    return names.select(*carry, entity, F.explode("tags").alias("tag"))


def entity_tag_pairs(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """(game_id, batch_id, <entity>, tag): one row per pair of each accepted game."""
    return expand_pairs(accepted_games(games, entity, guard), entity)


def entity_tag_totals(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """(<entity>, tag, count) over the whole input."""
    pairs = entity_tag_pairs(games, entity, guard)
    return pairs.groupBy(entity, "tag").agg(F.count(F.lit(1)).alias("count"))


def entity_tag_counts_per_batch(games: DataFrame, entity: str, guard: str = "developer") -> DataFrame:
    """(batch_id, <entity>, tag, count): pair counts within each batch."""
    pairs = entity_tag_pairs(games, entity, guard)
    return pairs.groupBy("batch_id", entity, "tag").agg(F.count(F.lit(1)).alias("count"))


def rejection_summary(games: DataFrame, guard: str = "developer") -> DataFrame:
    """(job, reason, rows): rows each pair count drops or rejects, by reason.

    One scan of the input feeds both jobs: each row yields one reason per job
    (or none), and a single aggregate counts them.
    """
    blank = has_blank(guard)
    per_job = [
        F.struct(
            F.lit(entity).alias("job"),
            F.when(blank, F.lit("blank_developer")).otherwise(rejection_reason(entity)).alias("reason"),
        )
        for entity in ENTITIES
    ]
    reasons = games.select(F.explode(F.array(*per_job)).alias("r")).select("r.job", "r.reason")
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("job", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
