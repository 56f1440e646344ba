"""Tags for games without any, learnt from the names and descriptions of tagged games.

Every word votes for the tags that its games carry more often than others do,
and a game without tags gets those with the strongest vote among its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word's share of games with a tag counts as if so many games more had the word, with tags as usual.
USUAL = 100
# A word and a tag that stand on exactly the same games, at least so many, belong together for certain.
CERTAIN = 100


def words_and_tags(documents: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    """(line_id, words, tags): distinct words of the text columns and distinct tags, neither null nor blank.

    A word is a run of letters as written.  The empty word stands in every document.
    """
    words = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"\p{L}+"), F.lit(0))
    tags = F.array_distinct(F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda tag: tag != ""))
    return documents.select("line_id", F.array_distinct(F.concat(F.array(F.lit("")), words)).alias("words"), tags.alias("tags"))


def word_votes(tagged: DataFrame, top: int) -> DataFrame:
    """(word, tag, score): the ``top`` tags with the highest score for each word.

    The score is the share of the word's documents with the tag, drawn towards
    the tag's share of all documents, or 1 where the two belong together for
    certain.  A document's best tags are among the best of its words, so the
    others are not needed.
    """
    by_word = tagged.select(F.explode("words").alias("word"), "tags")
    uses = by_word.groupBy("word").agg(F.count("*").alias("uses"))
    both = by_word.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count("*").alias("both"))
    usual = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("games"))
    share = (F.col("both") + USUAL * F.col("games") / max(tagged.count(), 1)) / (F.col("uses") + USUAL)
    certain = (F.col("both") == F.col("uses")) & (F.col("both") == F.col("games")) & (F.col("both") >= CERTAIN)
    scored = both.join(uses, "word").join(usual, "tag").select("word", "tag", F.when(certain, 1.0).otherwise(share).alias("score"))
    order = Window.partitionBy("word").orderBy(F.desc("score"), "tag")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place")


def proposed_tags(documents: DataFrame, top: int = 5) -> DataFrame:
    """(line_id, rank, tag, score): the ``top`` best suited tags of each document without tags.

    documents: :func:`words_and_tags`, stored, since it is read several times.
    """
    votes = word_votes(documents.where(F.size("tags") > 0), top)
    untagged = documents.where(F.size("tags") == 0).select("line_id", F.explode("words").alias("word"))
    best = untagged.join(votes, "word").groupBy("line_id", "tag").agg(F.max("score").alias("score"))
    order = Window.partitionBy("line_id").orderBy(F.desc("score"), "tag")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("line_id", "rank", "tag", "score")
