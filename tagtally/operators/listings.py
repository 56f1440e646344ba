"""Games that are listed more than once under different ids.

Two listings belong together when they have the same title and a developer in
common, directly or through other listings.  Names are compared as
:func:`tagtally.operators.spellings.plain` writes them: letter case and stray
spaces do not matter, everything else does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.operators.market import current_rows
from tagtally.operators.spellings import plain
from tagtally.session import written


def shared_names(games: DataFrame) -> DataFrame:
    """(game_id, title, developer): the plain names that a game's newest version shares with other games.

    Nulls and names of nothing but spaces are shared with nobody.
    """
    rows = current_rows(games).select("game_id", plain("title").alias("title"), F.explode("developer").alias("developer"))
    names = rows.select("game_id", "title", plain("developer").alias("developer")).where("title <> '' and developer <> ''").distinct()
    shared = names.groupBy("title", "developer").agg(F.min("game_id").alias("first"), F.max("game_id").alias("last"))
    return names.join(shared.where("first < last"), ["title", "developer"], "left_semi").select("game_id", "title", "developer")


def connected(members: DataFrame, item: str, keys: list[str]) -> DataFrame:
    """(item, group_id): the least item that each item reaches through shared keys.

    In each pass an item takes the least group known to anyone it shares a key
    with, and then that group's own group, so that long chains close in few
    passes.  Groups only get smaller, and when none does, all is connected.
    Passes are written to the shared checkpoint folder; none depends on the
    plan of the one before.
    """
    members = written(members.select(item, *keys), "members")
    groups, moved = written(members.select(item, F.col(item).alias("group_id")).distinct(), "groups"), True
    while moved:
        known = members.join(groups, item)
        least = known.groupBy(*keys).agg(F.min("group_id").alias("near"))
        near = members.join(least, keys).groupBy(item).agg(F.min("near").alias("near"))
        further = groups.select(F.col(item).alias("near"), F.col("group_id").alias("far"))
        after = groups.join(near, item).join(further, "near").select(item, F.col("far").alias("group_id"), F.col("group_id").alias("before"))
        after = written(after, "groups")
        moved = not after.where("group_id < before").isEmpty()
        groups = after.select(item, "group_id")
    return groups


def duplicate_listings(games: DataFrame) -> DataFrame:
    """(game_id, group_id, listings): each game that is listed under other ids too.

    group_id is the least game_id of the listings that belong together, and
    listings their number.
    """
    groups = connected(shared_names(games), "game_id", ["title", "developer"])
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("listings"))
    return groups.join(sizes, "group_id").select("game_id", "group_id", "listings")
