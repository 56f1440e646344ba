"""Combinations of tags that many games carry together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.operators.market import current_tags
from tagtally.session import written


def grown_sets(state: DataFrame) -> DataFrame:
    """Each set of a state with one more of its games' later tags: found, later, n.

    state: sets (found), the tags after its last one (later) that some games have, and their number (n).
    """
    longer = state.select("found", "later", "n", F.posexplode("later").alias("place", "tag"))
    return longer.select(F.concat("found", F.array("tag")).alias("found"), F.expr("slice(later, place + 2, size(later))").alias("later"), "n")


def frequent_sets(games: DataFrame, one_in: int = 100) -> DataFrame:
    """(tags, games, lift): sets of two or more tags that at least one game in ``one_in`` has.

    lift tells how many times as often the tags meet as they would by chance.
    Sets grow by one tag at a time, rare tags first, and only frequent ones grow
    on, since no part of a frequent set is rarer than the set.
    """
    tagged = written(current_tags(games), "game-tags")
    total = tagged.count()
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("games"))
    # At most one_in times as many as a game has on average.
    frequent = counts.where(F.col("games") * one_in >= total).orderBy("games", "tag").collect()
    names = F.array(*[F.lit(row.tag) for row in frequent]).cast("array<string>")
    shares = F.array(*[F.lit(row.games / total) for row in frequent]).cast("array<double>")

    numbers = F.filter(F.transform("tags", lambda tag: F.array_position(names, tag).cast("int")), lambda k: k > 0)
    baskets = tagged.select(F.array_sort(numbers).alias("later")).where(F.size("later") > 1)
    state = baskets.groupBy("later").agg(F.count("*").alias("n")).select(F.array().cast("array<int>").alias("found"), "later", "n")
    state = written(grown_sets(written(state, "baskets")).where(F.size("later") > 0), "tag-sets")
    found = []
    while not found or not found[-1].isEmpty():
        grown = grown_sets(state)
        sets = grown.groupBy("found").agg(F.sum("n").alias("games")).where(F.col("games") * one_in >= total)
        found.append(written(sets, "frequent-sets"))
        state = written(grown.where(F.size("later") > 0).join(found[-1].select("found"), "found", "left_semi"), "tag-sets")

    sets = found[0]
    for more in found[1:]:
        sets = sets.unionByName(more)
    chance = F.aggregate("found", F.lit(1.0), lambda share, k: share * F.get(shares, k - 1))
    tags = F.array_sort(F.transform("found", lambda k: F.get(names, k - 1)))
    return sets.select(tags.alias("tags"), "games", (F.col("games") / total / chance).alias("lift"))
