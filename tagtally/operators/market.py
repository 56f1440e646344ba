"""Reports on the catalog as it now stands: suggested tags, tag changes, and the market of each tag.

A game's current rows are those with its greatest ``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.session import written

# Tags whose lists of closest ones are broadcast; with more of them the join shuffles.
BROADCAST_TAGS = 50_000
GAMES_PER_TASK = 50_000

MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# `12 Mar, 2019`, `Mar 2019` and `2019-03-12`.
DATED = rf"\A(?:[0-9]{{1,2}} {MONTH}, |{MONTH} )([0-9]{{4}})\z|\A([0-9]{{4}})-[0-9]{{2}}-[0-9]{{2}}\z"


def current_rows(games: DataFrame) -> DataFrame:
    """All rows of each game's newest version, columns unchanged.

    The newest times are found first, so a game with very many rows is never sorted.
    The rows are joined by game alone, so steps that follow find each game's rows
    together and need not shuffle them again.
    """
    newest = games.groupBy("game_id").agg(F.max("arrived_at").alias("newest"))
    # No row is later than the newest.  An equality would make the time a second key of the shuffle.
    return games.join(newest.hint("shuffle_hash"), "game_id").where(F.col("arrived_at") >= F.col("newest")).select(*games.columns)


def current_tags(games: DataFrame) -> DataFrame:
    """(game_id, tags): every game once, with the distinct tags of its newest version, neither null nor blank."""
    rows = current_rows(games.select("game_id", "arrived_at", "tags"))
    named = F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda tag: tag != "")
    return rows.groupBy("game_id").agg(F.array_distinct(F.flatten(F.collect_set(named))).alias("tags"))


def closest_tags(tagged: DataFrame, common: DataFrame, keep: int) -> DataFrame:
    """(tag, closest): for each common tag the ``keep`` common tags closest to it, as (tag, score) from the closest on.

    tagged: games with all their tags (tags).  common: (tag, games), with the number of games of each.
    The closeness of two tags is the share of games with either that have both.
    """
    pairs = tagged.select(F.explode("tags").alias("tag"), "tags").join(common, "tag")
    pairs = pairs.select("tag", "games", F.explode("tags").alias("other")).where("tag < other")
    both = pairs.groupBy("tag", "other").agg(F.count("*").alias("both"), F.first("games").alias("games"))
    both = both.join(common.toDF("other", "other_games"), "other")
    score = F.col("both") / (F.col("games") + F.col("other_games") - F.col("both"))
    scored = both.select(F.inline(F.array(
        F.struct(F.col("tag"), F.col("other"), score.alias("score")), F.struct(F.col("other").alias("tag"), F.col("tag").alias("other"), score.alias("score"))
    )))
    order = Window.partitionBy("tag").orderBy(F.desc("score"), "other")
    nearest = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)
    entries = F.array_sort(F.collect_list(F.struct("place", "other", "score")))
    return nearest.groupBy("tag").agg(entries.alias("closest"))


def suggested_tags(games: DataFrame, least_games: int = 10, top: int = 3) -> DataFrame:
    """(game_id, rank, tag, score, because): the tags that each game most likely lacks.

    A game with k tags finds the first ``top`` that it lacks among the first
    k + ``top`` of each own tag's closest, since it has at most k of them
    already.  No others can be among its best.
    """
    tagged = written(current_tags(games).where(F.size("tags") > 0), "game-tags")
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("games"))
    common = written(counts.where(F.col("games") >= least_games), "common-tags")
    most, count = tagged.agg(F.max(F.size("tags")), F.count("*")).first()
    closest = written(closest_tags(tagged, common, min(most or 0, common.count()) + top), "closest-tags")
    if closest.count() <= BROADCAST_TAGS:
        closest = F.broadcast(closest)
    # Each task keeps its games to the end, so their candidates are never shuffled.
    own = tagged.repartition(count // GAMES_PER_TASK + 1, "game_id").select("game_id", F.col("tags").alias("own"), F.explode("tags").alias("tag"))
    lacking = F.filter(F.slice("closest", F.lit(1), F.size("own") + top), lambda near: ~F.array_contains("own", near["other"]))
    near = own.join(closest, "tag").select("game_id", F.col("tag").alias("because"), F.inline(F.slice(lacking, 1, top)))
    best = near.groupBy("game_id", F.col("other").alias("tag")).agg(F.min(F.struct((-F.col("score")).alias("order"), "because")).alias("best"))
    order = Window.partitionBy("game_id").orderBy("best.order", "tag")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("game_id", "rank", "tag", (-F.col("best.order")).alias("score"), "best.because")


def tag_changes(games: DataFrame) -> DataFrame:
    """(game_id, changed_at, tag, change): tags that each version added to or removed from the one before.

    A version is all rows of a game with one ``arrived_at``; null tags are left out.
    """
    tags = F.array_distinct(F.array_compact(F.coalesce("tags", F.array().cast("array<string>"))))
    versions = games.select("game_id", "arrived_at", F.array_sort(tags).alias("tags")).groupBy("game_id", "arrived_at").agg(
        F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags")
    )
    before = F.lag("tags").over(Window.partitionBy("game_id").orderBy("arrived_at"))
    steps = versions.withColumn("before", before).where("before is not null")

    def marked(one: str, other: str, change: str) -> Column:
        return F.transform(F.array_except(one, other), lambda tag: F.struct(tag.alias("tag"), F.lit(change).alias("change")))

    changes = F.concat(marked("tags", "before", "added"), marked("before", "tags", "removed"))
    return steps.select("game_id", F.col("arrived_at").alias("changed_at"), F.inline(changes))


def release_year(text: str) -> Column:
    """The year of a release date in one of the catalog's three forms, else null."""
    year = F.concat(F.regexp_extract(text, DATED, 1), F.regexp_extract(text, DATED, 2))
    return F.when(year != "", year.cast("int"))


def tag_market(games: DataFrame) -> DataFrame:
    """(tag, release_year, games, share, publishers, median_price) of the current catalog.

    share is the part of the year's games that have the tag.  Each of a game's
    prices counts once towards the median.  The rows of a game are gathered
    once, and what counts once for each game is made distinct there, so only
    sums are shuffled afterwards.
    """
    fields = ["tags", "publisher", "price", "release_year"]
    rows = current_rows(games.select("game_id", "arrived_at", "tags", "publisher", "price", release_year("release_date").alias("release_year")))
    rows = written(rows.groupBy("game_id").agg(F.collect_set(F.struct(*fields)).alias("rows")), "current-games")

    def tagged(*values: str) -> DataFrame:
        """Each game's distinct combinations of a tag, a year and further values."""
        def marked(row: Column) -> Column:
            return F.transform(row["tags"], lambda tag: F.struct(tag.alias("tag"), *[row[value].alias(value) for value in ("release_year", *values)]))

        return rows.select(F.inline(F.array_distinct(F.flatten(F.array_compact(F.transform("rows", marked)))))).where("tag <> ''")

    key = ["tag", "release_year"]
    medians = tagged("price").groupBy(*key).agg(F.median("price").alias("median_price"), F.lit(0).cast("long").alias("games"), F.lit(0).cast("long").alias("publishers"))
    counts = tagged().groupBy(*key).agg(
        F.lit(None).cast("double").alias("median_price"), F.count("*").alias("games"), F.lit(0).cast("long").alias("publishers"))
    # Whole lists of tags go to their publisher's year; single ones would take several times the room.
    listed = rows.select(F.inline("rows")).select("release_year", "tags", F.explode("publisher").alias("name")).where("name <> ''")
    named = listed.repartition("name", "release_year").select("release_year", "name", F.explode("tags").alias("tag")).where("tag <> ''")
    names = named.distinct().groupBy(*key).agg(
        F.lit(None).cast("double").alias("median_price"), F.lit(0).cast("long").alias("games"), F.count("*").alias("publishers"))
    # A union and a sum match null years, which a join would lose.
    found = medians.unionByName(counts).unionByName(names).groupBy(*key).agg(
        F.max("median_price").alias("median_price"), F.sum("games").alias("games"), F.sum("publishers").alias("publishers"))
    years = rows.select(F.explode(F.array_distinct("rows.release_year")).alias("year")).groupBy("year").agg(F.count("*").alias("all_games"))
    joined = found.join(F.broadcast(years), F.col("release_year").eqNullSafe(F.col("year")))
    return joined.select(*key, "games", (F.col("games") / F.col("all_games")).alias("share"), "publishers", "median_price")
