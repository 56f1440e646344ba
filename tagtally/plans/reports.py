"""Batch reports over a catalog folder.

Each function takes a session and the folder holding the tables
(``games.parquet``, ``game_docs.parquet`` and the stores) and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import catalog, current, history, listings, market, pairs, rankings, similar, sketches, spellings, tag_sets, text_tags, trends, words
from tagtally.plans import exports, stores
from tagtally.session import new_run_dir, written
from tagtally.sources.tables import Catalog
from tagtally.sources.game_docs import parse_game_docs as parse_lines


def _games(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).games()


# --------------------------------------------------------------------------- catalog


def scan_games(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the catalog with its declared schema, repeats kept."""
    return _games(spark, root)


def latest_game_versions(spark: SparkSession, root: str) -> DataFrame:
    """The most recently delivered version of each game."""
    return catalog.latest_versions(_games(spark, root))


def current_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """(kind, name, tag, games): games that, as they now stand, have each developer or publisher pair."""
    return current.current_counts(_games(spark, root))


def trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """(hour, rank, tag, count, rise): each hour's ten tags whose use rose most against the hour before."""
    counts = trends.hourly_tags(_games(spark, root)).groupBy("hour", "tag").agg(F.count("*").alias("count"))
    return trends.rising_tags(counts)


def filter_blank_developer(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows without a blank developer, all columns unchanged."""
    return pairs.drop_blank_developer(_games(spark, root))


# --------------------------------------------------------------------------- words


def clean_tag_lines(spark: SparkSession, root: str) -> DataFrame:
    """(game_id, batch_id, line): each game's cleaned, non-empty tag line."""
    return words.clean_tag_lines(_games(spark, root))


def tag_words(spark: SparkSession, root: str) -> DataFrame:
    """(game_id, batch_id, word): one row per word occurrence."""
    return words.tag_words(_games(spark, root))


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """(word, count) over the whole catalog."""
    return words.word_totals(_games(spark, root))


def word_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, word, count) within each arrival batch."""
    return words.word_counts_per_batch(_games(spark, root))


def latest_period_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """(word, batch_id, count) of each word's last batch."""
    return words.latest_period_word_counts(_games(spark, root))


def whole_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """(tag, count) of whole tags."""
    return words.whole_tag_totals(_games(spark, root))


def whole_tag_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, tag, count) of whole tags within each batch."""
    return words.whole_tag_counts_per_batch(_games(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """(rank, word, count): the twenty most frequent words."""
    return rankings.top_words(words.word_totals(_games(spark, root)), 20)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """(word, count): twenty frequent words with sketch-estimated counts."""
    return sketches.approx_top_words(_games(spark, root), 20)


def batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, documents, words) per arrival batch."""
    return words.batch_sizes(_games(spark, root))


# --------------------------------------------------------------------------- pairs


def developer_tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_pairs(_games(spark, root), "developer")


def publisher_tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_pairs(_games(spark, root), "publisher")


def developer_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_totals(_games(spark, root), "developer")


def publisher_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_totals(_games(spark, root), "publisher")


def developer_tag_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_counts_per_batch(_games(spark, root), "developer")


def publisher_tag_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return pairs.entity_tag_counts_per_batch(_games(spark, root), "publisher")


def reject_malformed_developer(spark: SparkSession, root: str) -> DataFrame:
    return pairs.rejected_games(_games(spark, root), "developer")


def reject_malformed_publisher(spark: SparkSession, root: str) -> DataFrame:
    return pairs.rejected_games(_games(spark, root), "publisher")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return pairs.rejection_summary(_games(spark, root))


def developer_tag_history(spark: SparkSession, root: str) -> DataFrame:
    """Running (developer, tag) totals as of every batch of the catalog."""
    games = _games(spark, root)
    per_batch = pairs.entity_tag_counts_per_batch(games, "developer")
    return history.running_history(per_batch, games, ["developer", "tag"])


def publisher_tag_profiles(spark: SparkSession, root: str) -> DataFrame:
    return rankings.tag_profiles(pairs.entity_tag_totals(_games(spark, root), "publisher"), "publisher")


def developer_tag_profiles(spark: SparkSession, root: str) -> DataFrame:
    return rankings.tag_profiles(pairs.entity_tag_totals(_games(spark, root), "developer"), "developer")


def rekey_publisher_totals(spark: SparkSession, root: str) -> DataFrame:
    return rankings.rekey_totals(pairs.entity_tag_totals(_games(spark, root), "publisher"), "publisher")


def top_tags_per_publisher(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_tags(pairs.entity_tag_totals(_games(spark, root), "publisher"), "publisher", 5)


def result_documents(spark: SparkSession, root: str) -> DataFrame:
    return rankings.result_documents(pairs.entity_tag_totals(_games(spark, root), "publisher"), "publisher")


def preview_counts(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 (publisher, tag) counts of each batch in key order."""
    per_batch = pairs.entity_tag_counts_per_batch(_games(spark, root), "publisher")
    return rankings.preview_per_batch(per_batch, ["publisher", "tag"], 50)


def approx_distinct_publishers_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_entities_per_tag(_games(spark, root), "publisher")


# --------------------------------------------------------------------------- raw export


def parse_game_docs(spark: SparkSession, root: str) -> DataFrame:
    """One parsed row per raw export line, with a reason for lines that fail."""
    return parse_lines(Catalog(spark, root).game_docs())


# --------------------------------------------------------------------------- stores


def upsert_latest_period(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Each word's latest-batch count upserted into the period store, published atomically."""
    cat = Catalog(spark, root)
    result = stores.upsert_latest_period(cat.games(), cat.word_period_store())
    target = store_dir or new_run_dir(spark, "word_period_store")
    return stores.rewrite_store(spark, result, target, stores.WORD_COUNTS)


def repair_developer_tag_store(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (developer, tag) of the developer store."""
    return stores.repair_developer_tag_store(Catalog(spark, root).developer_tag_store())


def upsert_developer_tag_totals(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """This catalog's totals upserted into the repaired developer store, published atomically."""
    cat = Catalog(spark, root)
    result = stores.upsert_developer_tag_totals(cat.games(), cat.developer_tag_store())
    target = store_dir or new_run_dir(spark, "developer_tag_store")
    return stores.rewrite_store(spark, result, target, stores.pair_counts_schema("developer"))


def upsert_word_totals(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Word totals upserted into the totals store, published as a new snapshot.

    The result is written as the next snapshot of ``store_dir`` (a fresh
    folder under the shared checkpoint folder by default), so readers see the
    old store or the new one, never a mix.
    """
    cat = Catalog(spark, root)
    result = stores.upsert_word_totals(cat.games(), cat.word_totals_store())
    target = store_dir or new_run_dir(spark, "word_totals_store")
    return stores.rewrite_store(spark, result, target, stores.WORD_COUNTS)


def upsert_publisher_tag_totals(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """(publisher, tag) totals upserted into the publisher store, published atomically."""
    cat = Catalog(spark, root)
    result = stores.upsert_publisher_tag_totals(cat.games(), cat.publisher_tag_store())
    target = store_dir or new_run_dir(spark, "publisher_tag_store")
    return stores.rewrite_store(spark, result, target, stores.pair_counts_schema("publisher"))


def first_words_per_batch(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """(batch_id, word, count): each batch's first ``rows`` words in binary order."""
    per_batch = words.word_counts_per_batch(_games(spark, root))
    return rankings.preview_per_batch(per_batch, ["word"], rows)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, reason, lines): export lines that fail to parse, per file and reason."""
    parsed = parse_lines(Catalog(spark, root).game_docs(), carry=("source_file",))
    failed = parsed.where(F.col("reason").isNotNull())
    return failed.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def suggest_game_tags(spark: SparkSession, root: str) -> DataFrame:
    """(game_id, rank, tag, score, because): three tags that each game most likely lacks."""
    return market.suggested_tags(_games(spark, root))


def tag_change_log(spark: SparkSession, root: str) -> DataFrame:
    """(game_id, changed_at, tag, change): every tag that a revision added or removed."""
    return market.tag_changes(_games(spark, root))


def tag_market_report(spark: SparkSession, root: str) -> DataFrame:
    """(tag, release_year, games, share, publishers, median_price) of the current catalog."""
    return market.tag_market(_games(spark, root))


def audit_result_stores(spark: SparkSession, root: str) -> DataFrame:
    """The stores of running totals against a recount: missing, orphaned, equal or differing keys."""
    cat, no_name = Catalog(spark, root), F.lit(None).cast("string").alias("name")
    developer = F.col("publisher").alias("name")
    checks = {
        "word": (cat.word_totals_store().select(no_name, F.col("word").alias("tag"), "count", "updated_at"),
                 word_totals(spark, root).select(no_name, F.col("word").alias("tag"), "count")),
        "publisher": (cat.publisher_tag_store().withColumnRenamed("publisher", "name"),
                      publisher_tag_totals(spark, root).withColumnRenamed("publisher", "name")),
        # The developer store keeps its names in a column called publisher.
        "developer": (cat.developer_tag_store().select(developer, "tag", "count", "updated_at"),
                      developer_tag_totals(spark, root).withColumnRenamed("developer", "name")),
    }
    found = [stores.audit_store(*sides).select(F.lit(store).alias("store"), "*") for store, sides in checks.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def frequent_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """(tags, games, lift): tag combinations that at least one game in a hundred carries."""
    return tag_sets.frequent_sets(_games(spark, root))


def merge_spellings_job(spark: SparkSession, root: str, mapping_dir: str | None = None) -> DataFrame:
    """(publisher, tag, count) with the spellings of each publisher and tag merged.

    Writes which spelling is shown for each one to ``mapping_dir``: the folders
    ``publisher`` and ``tag``, with the columns spelling and shown.
    """
    target = (mapping_dir or new_run_dir(spark, "spellings")).rstrip("/")
    counts = publisher_tag_totals(spark, root).where(F.btrim("publisher", F.lit(" ")) != "")
    shown = {}
    for column in ("publisher", "tag"):
        spellings.shown_spellings(counts, column).write.parquet(f"{target}/{column}")
        shown[column] = spark.read.schema("spelling string, shown string").parquet(f"{target}/{column}")
    return spellings.merged_counts(counts, shown)


def similar_publishers(spark: SparkSession, root: str) -> DataFrame:
    """(publisher, rank, similar_publisher, similarity): the five publishers whose games are tagged most alike."""
    return similar.similar_publishers(publisher_tag_totals(spark, root))


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """(game_id, group_id, listings): games listed under several ids, and which listings belong together."""
    return listings.duplicate_listings(_games(spark, root))


def tag_untagged_games(spark: SparkSession, root: str) -> DataFrame:
    """(line_id, rank, tag, score): five tags for each exported game without any, judged by its name and description."""
    parsed = parse_lines(Catalog(spark, root).game_docs(), strings=("short_description",)).where("reason is null")
    return text_tags.proposed_tags(written(text_tags.words_and_tags(parsed, ("title", "short_description")), "words-and-tags"))


def merge_export_job(spark: SparkSession, root: str, merged_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """The newest document of each game, from the delivered catalog or the raw export, and when it came."""
    tables = Catalog(spark, root)
    return exports.merge_export(
        spark, tables.games(), tables.game_docs(),
        merged_dir or new_run_dir(spark, "merged-catalog"), quarantine_dir or new_run_dir(spark, "merge-quarantine"),
    )
