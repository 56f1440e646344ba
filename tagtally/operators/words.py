"""Word counts over cleaned tag lines, and whole-tag counts.

Every count here is one generate (explode) followed by a partial hash
aggregate, a shuffle of the pre-aggregated rows, and a final aggregate.  The
partial aggregate runs before the shuffle, so a word carried by a large share
of the rows (``Indie`` sits on over two fifths of the catalog) sends one row
per map task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.tags import clean_tag_line, line_words


def clean_tag_lines(games: DataFrame) -> DataFrame:
    """(game_id, batch_id, line): each game's cleaned tag line.

    Rows with a null tags array or an empty line are left out.
    """
    return games.select("game_id", "batch_id", clean_tag_line("tags").alias("line")).where(
        F.col("line") != ""
    )


def words_of(df: DataFrame, carry: tuple[str, ...] = (), tags: str = "tags") -> DataFrame:
    """(*carry, word): one row per piece of each row's cleaned tag line."""
    lines = df.select(*carry, clean_tag_line(tags).alias("line")).where(F.col("line") != "")
    return lines.select(*carry, F.explode(line_words("line")).alias("word"))


def tag_words(games: DataFrame) -> DataFrame:
    """(game_id, batch_id, word): one row per piece of each cleaned line."""
    return words_of(games, ("game_id", "batch_id"))


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def word_totals(games: DataFrame) -> DataFrame:
    """(word, count): occurrences of each word over the whole input."""
    return _count(tag_words(games), "word")


def word_counts_per_batch(games: DataFrame) -> DataFrame:
    """(batch_id, word, count): occurrences of each word within each batch."""
    return _count(tag_words(games), "batch_id", "word")


def latest_of_batches(per_batch: DataFrame, *keys: str) -> DataFrame:
    """Per key, the batch_id and count of the greatest batch that holds the key."""
    count = F.max_by("count", "batch_id").alias("count")
    return per_batch.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), count)


def latest_period_word_counts(games: DataFrame) -> DataFrame:
    """(word, batch_id, count): each word's count in the last batch that had it."""
    return latest_of_batches(word_counts_per_batch(games), "word")


def whole_tags(games: DataFrame) -> DataFrame:
    """(game_id, batch_id, tag): one row per tag element; null elements stay null."""
    return games.select("game_id", "batch_id", F.explode("tags").alias("tag"))


def whole_tag_totals(games: DataFrame) -> DataFrame:
    """(tag, count): occurrences of each whole tag, a null tag being its own key."""
    return _count(whole_tags(games), "tag")


def whole_tag_counts_per_batch(games: DataFrame) -> DataFrame:
    """(batch_id, tag, count): occurrences of each whole tag within each batch."""
    return _count(whole_tags(games), "batch_id", "tag")


def batch_sizes(games: DataFrame) -> DataFrame:
    """(batch_id, documents, words): rows and word occurrences per batch."""
    pieces = F.when(F.col("line") != "", F.size(line_words("line"))).otherwise(F.lit(0))
    per_row = games.select("batch_id", clean_tag_line("tags").alias("line")).select(
        "batch_id", F.coalesce(pieces, F.lit(0)).alias("pieces")
    )
    return per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("pieces").cast("bigint").alias("words")
    )
