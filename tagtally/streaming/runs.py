"""Finite runs of the streaming jobs over a catalog folder.

Each function streams ``<root>/games.parquet`` (or ``game_docs.parquet``)
through one of the jobs in :mod:`tagtally.streaming.jobs` with the
``availableNow`` trigger, into a fresh folder under the shared checkpoint
folder, and returns the resulting table.  They are the batch-sized way to run
the jobs: backfills, reconciliations and checks that the streamed results
equal the batch reports.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtally import schemas
from tagtally.plans import exports, stores
from tagtally.plans.documents import accepted_documents, document_pair_counts, document_word_counts
from tagtally.session import new_run_dir
from tagtally.sinks.versioned import COMPACT_EVERY, ChangelogTable, EpochLog, SnapshotTable
from tagtally.sources.game_docs import parse_game_docs
from tagtally.sources.tables import Catalog
from tagtally.streaming import catalog_jobs, jobs, versions
from tagtally.streaming.jobs import AVAILABLE_NOW, Source, wait


class Run:
    """Folders of one run: checkpoints and outputs side by side."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.spark = spark
        self.dir = base or new_run_dir(spark, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.dir, *parts])

    def store(self, name: str, schema, seed: DataFrame | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema, seed)

    def log(self, name: str, schema) -> EpochLog:
        return EpochLog(self.spark, self.path(name), schema, COMPACT_EVERY)

    def changelog(self, name: str, schema, keys: list[str], seed: DataFrame | None = None) -> ChangelogTable:
        return ChangelogTable(self.spark, self.path(name), schema, keys, seed)


# Files that one trigger takes: with files of 128 MB, some 60 GB for a cluster to share.
MAX_FILES_PER_TRIGGER = 500


def _games_source(spark: SparkSession, root: str, max_files: int | None = MAX_FILES_PER_TRIGGER,
                  max_bytes: int | None = None) -> Source:
    return Source(Catalog(spark, root).path("games"), max_files, max_bytes)


def _docs_source(spark: SparkSession, root: str, max_files: int = MAX_FILES_PER_TRIGGER) -> Source:
    return Source(Catalog(spark, root).path("game_docs"), max_files)


def run_with_restarts(start: Callable[[dict], list[StreamingQuery]], restarts: int = 1) -> None:
    """Run a job to the end of its input, stopped after its next trigger and started again ``restarts`` times.

    start: starts the job's queries with a trigger, always on the same
    checkpoints.  A query may be stopped in the middle of a micro-batch.
    """
    for _ in range(restarts):
        for query in start({"processingTime": "0 seconds"}):
            while query.isActive and not (query.lastProgress and query.lastProgress["numInputRows"]):
                if query.status["message"].startswith("Waiting for data") and not query.status["isDataAvailable"]:
                    break
                time.sleep(0.05)
            query.stop()
    wait(start(AVAILABLE_NOW))


# --------------------------------------------------------------------------- words


def stream_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals kept in streaming state; the store after the stream drains."""
    run = Run(spark, "stream_word_totals")
    store = run.changelog("totals", stores.WORD_COUNTS, ["word"])
    wait(jobs.word_totals_job(spark, _games_source(spark, root), store, run.path("checkpoint")))
    return store.read()


def tag_counts_restart(spark: SparkSession, root: str, max_files: int = 1) -> DataFrame:
    """Word totals after a run that is stopped with input left and restarted, twice.

    Each trigger takes ``max_files`` files, so a catalog of more files is cut anywhere.
    """
    run = Run(spark, "tag_counts_restart")
    store = run.changelog("totals", stores.WORD_COUNTS, ["word"])
    source = _games_source(spark, root, max_files=max_files)
    run_with_restarts(lambda trigger: jobs.word_totals_job(spark, source, store, run.path("checkpoint"), trigger), 2)
    return store.read()


def stream_whole_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_whole_tag_totals")
    store = run.changelog("totals", jobs.counts_schema("tag"), ["tag"])
    wait(jobs.whole_tag_totals_job(spark, _games_source(spark, root), store, run.path("checkpoint")))
    return store.read()


def stream_word_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_word_counts_per_batch")
    store = run.changelog("per_batch", jobs.BATCH_WORDS, ["batch_id", "word"])
    wait(jobs.word_counts_per_batch_job(spark, _games_source(spark, root), store, run.path("checkpoint")))
    return store.read()


def stream_latest_period_word_counts(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_latest_period_word_counts")
    store = run.changelog("period", jobs.PERIOD, ["word"])
    wait(jobs.latest_period_job(spark, _games_source(spark, root), store, run.path("checkpoint")))
    return store.read().select("word", "batch_id", "count")


def stream_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_batch_sizes")
    store = run.changelog("sizes", jobs.BATCH_SIZES, ["batch_id"])
    wait(jobs.batch_sizes_job(spark, _games_source(spark, root), store, run.path("checkpoint")))
    return store.read()


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals from the job that also previews and writes per-batch counts."""
    run = Run(spark, "stream_fan_out")
    per_batch = run.changelog("per_batch", jobs.BATCH_WORDS, ["batch_id", "word"])
    totals = run.changelog("totals", stores.WORD_COUNTS, ["word"])
    wait(jobs.fan_out_job(spark, _games_source(spark, root), per_batch, totals, run.path("checkpoint")))
    return totals.read()


def tag_counts_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, word, count): the first ten words of each batch, as printed."""
    run = Run(spark, "tag_counts_preview_job")
    log = run.log("preview", jobs.BATCH_WORDS)
    wait(jobs.preview_job(spark, _games_source(spark, root), log, run.path("checkpoint")))
    return log.read()


def processing_time_word_counts(spark: SparkSession, root: str, interval: str = "500 milliseconds") -> DataFrame:
    """(trigger_id, word, count) per wall-clock micro-batch of fixed length."""
    run = Run(spark, "processing_time_word_counts")
    log = run.log("per_trigger", jobs.TRIGGER_WORDS)
    queries = jobs.trigger_word_counts_job(
        spark, _games_source(spark, root), log, run.path("checkpoint"), {"processingTime": interval}
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
    return log.read()


def tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The word totals store after streaming the catalog into the existing stores."""
    cat = Catalog(spark, root)
    run = Run(spark, "tag_counts_job")
    totals_seed = cat.word_totals_store().select("word", F.col("count").cast("bigint").alias("count"))
    period_seed = cat.word_period_store().select(
        "word", F.lit(None).cast("bigint").alias("batch_id"), F.col("count").cast("bigint").alias("count")
    )
    totals = run.changelog("word_totals_store", stores.WORD_COUNTS, ["word"], totals_seed)
    period = run.changelog("word_period_store", jobs.PERIOD, ["word"], period_seed)
    wait(jobs.tag_counts_job(spark, _games_source(spark, root), totals, period, run.path("checkpoints")))
    return totals.read()


# --------------------------------------------------------------------------- pairs


def _pair_totals(spark: SparkSession, root: str, entity: str, name: str, seed: DataFrame | None = None,
                 preview_rows: int = 0) -> DataFrame:
    run = Run(spark, name)
    store = run.changelog("totals", stores.pair_counts_schema(entity), [entity, "tag"], seed)
    quarantine = run.log("quarantine", jobs.REJECTED)
    wait(jobs.pair_counts_job(
        spark, _games_source(spark, root), entity, store, quarantine, run.path("checkpoints"), AVAILABLE_NOW, preview_rows
    ))
    return store.read()


def stream_developer_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return _pair_totals(spark, root, "developer", "stream_developer_tag_totals")


def stream_publisher_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return _pair_totals(spark, root, "publisher", "stream_publisher_tag_totals")


def stream_checkpoint_resume(spark: SparkSession, root: str, max_files: int = 1) -> DataFrame:
    """Publisher totals of a run stopped with input left, then started again on the same checkpoint."""
    run = Run(spark, "stream_checkpoint_resume")
    store = run.changelog("totals", stores.pair_counts_schema("publisher"), ["publisher", "tag"])
    quarantine = run.log("quarantine", jobs.REJECTED)
    source = _games_source(spark, root, max_files=max_files)
    run_with_restarts(lambda trigger: jobs.pair_counts_job(
        spark, source, "publisher", store, quarantine, run.path("checkpoints"), trigger, preview_rows=0
    ))
    return store.read()


def developer_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The repaired developer store after streaming the catalog's totals into it."""
    seed = stores.repair_developer_tag_store(Catalog(spark, root).developer_tag_store()).select(
        "developer", "tag", "count"
    )
    return _pair_totals(spark, root, "developer", "developer_tag_counts_job", seed, preview_rows=50)


def publisher_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The publisher store after streaming the catalog's totals into it."""
    seed = Catalog(spark, root).publisher_tag_store().select(
        "publisher", "tag", F.col("count").cast("bigint").alias("count")
    )
    return _pair_totals(spark, root, "publisher", "publisher_tag_counts_job", seed, preview_rows=50)


def current_catalog_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """(kind, name, tag, games) of the games as they now stand, kept by the streamed catalog's revisions."""
    run = Run(spark, "current_catalog_counts_job")
    counts = catalog_jobs.pair_games_table(spark, run.path("counts"))
    wait(catalog_jobs.current_counts_job(
        spark, _games_source(spark, root), counts, catalog_jobs.versions_table(spark, run.path("versions")),
        run.log("quarantine", jobs.REJECTED), run.path("checkpoints"),
    ))
    return counts.read()


def stream_trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """(hour, rank, tag, count, rise): the tags that rose most in each hour of the streamed catalog."""
    run = Run(spark, "stream_trending_tags")
    rankings = run.changelog("rankings", catalog_jobs.RANKINGS, ["hour"])
    counts = run.changelog("counts", catalog_jobs.HOURLY, ["hour", "tag"])
    wait(catalog_jobs.trending_tags_job(spark, _games_source(spark, root), counts, rankings, run.path("checkpoint")))
    return catalog_jobs.read_rankings(rankings)


def game_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each game with the period in which it held, from the streamed catalog."""
    run = Run(spark, "game_history_job")
    history = versions.history_table(spark, run.path("history"))
    wait(versions.game_history_job(spark, _games_source(spark, root), history, run.path("checkpoint")))
    return versions.versions(history.read())


def load_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed games of a folder of JSON Lines files, read as a stream that is stopped once with files left."""
    run = Run(spark, "load_export")
    games, quarantine = run.log("games", schemas.EXPORTED_GAMES), run.log("quarantine", schemas.REJECTED_LINES)
    source = Source(folder, MAX_FILES_PER_TRIGGER)
    run_with_restarts(lambda trigger: catalog_jobs.export_job(spark, source, games, quarantine, run.path("checkpoint"), trigger))
    return games.read()


def stream_publisher_tag_profiles(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_publisher_tag_profiles")
    totals = run.changelog("totals", stores.pair_counts_schema("publisher"), ["publisher", "tag"])
    profiles = run.changelog("profiles", jobs.profiles_schema("publisher"), ["publisher"])
    wait(jobs.publisher_profiles_job(spark, _games_source(spark, root), totals, profiles, run.path("checkpoint")))
    return profiles.read()


def developer_tag_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of all running (developer, tag) totals after every batch."""
    run = Run(spark, "developer_tag_history_job")
    history_dir = run.path("history")
    wait(jobs.pair_history_job(spark, _games_source(spark, root), "developer", history_dir, run.path("state"),
                               run.path("checkpoint")))
    return jobs.read_history(spark, history_dir, "developer")


def stream_games(spark: SparkSession, root: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Every delivered row, fed through a rate-bounded stream into a Parquet sink."""
    run = Run(spark, "stream_games")
    sink = run.path("delivered")
    wait(jobs.deliver_games_job(spark, _games_source(spark, root, None, max_bytes_per_trigger), sink, run.path("checkpoint")))
    return spark.read.schema(schemas.GAMES).parquet(sink)


# --------------------------------------------------------------------------- raw export


def _ingest(spark: SparkSession, root: str, run: Run) -> EpochLog:
    accepted = jobs.typed_docs_log(spark, run.path("documents"))
    quarantine = run.log("quarantine", jobs.QUARANTINE)
    wait(jobs.ingest_game_docs_job(spark, _docs_source(spark, root), accepted, quarantine, run.path("checkpoint")))
    return accepted


def ingest_game_docs(spark: SparkSession, root: str) -> DataFrame:
    """Typed documents of every export line that parses; the rest is quarantined."""
    return _ingest(spark, root, Run(spark, "ingest_game_docs")).read()


def stream_game_docs_ingest(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`ingest_game_docs`, restarted once on its checkpoint: nothing lands twice."""
    run = Run(spark, "stream_game_docs_ingest")
    _ingest(spark, root, run)
    return _ingest(spark, root, run).read()


def replay_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of each line that ingestion set aside, once it is mended: typed fields, or the reason that remains."""
    run = Run(spark, "replay_quarantine_job")
    loaded = _ingest(spark, root, run).read()
    set_aside = run.log("quarantine", jobs.QUARANTINE).read()
    return exports.replay_quarantine(
        exports.quarantine_table(spark, run.path("left"), set_aside), exports.catalog_table(spark, run.path("catalog"), loaded)
    )


def _docs_pairs(spark: SparkSession, root: str, entity: str) -> DataFrame:
    run = Run(spark, f"docs_to_{entity}_tag_totals")
    typed = _ingest(spark, root, run).read()
    totals, rejected = document_pair_counts(typed, entity)
    rejected.write.mode("overwrite").parquet(run.path("rejected"))
    return totals


def docs_to_publisher_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return _docs_pairs(spark, root, "publisher")


def docs_to_developer_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return _docs_pairs(spark, root, "developer")


def docs_to_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word totals of every export line that parses, in one batch plan."""
    return document_word_counts(accepted_documents(parse_game_docs(Catalog(spark, root).game_docs())))
