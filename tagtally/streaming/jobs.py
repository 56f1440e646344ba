"""Streaming jobs: running totals, per-batch counts, keyed stores and side outputs.

Every job takes its source, sinks, trigger and checkpoint locations as
parameters and returns the started queries; :func:`wait` blocks until queries
started with the ``availableNow`` trigger have drained their source.

Design:

* **Running totals** are streaming aggregations (``groupBy().count()``) in
  ``update`` mode.  Their state lives in the state store, is checkpointed with
  the source offsets, and never expires, so totals carry on after a restart.
* **Stores** are :class:`~tagtally.sinks.versioned.ChangelogTable` or
  :class:`~tagtally.sinks.versioned.SnapshotTable` folders.  In
  ``foreachBatch`` each micro-batch computes the new rows of the keys it
  touched from the store as it stood before that micro-batch
  (:func:`write_changes`): a changelog table appends just those rows, a
  snapshot table publishes a whole new snapshot.  Both are versioned by the
  micro-batch id, so a micro-batch replayed after a failure writes the same
  rows again and the store stays as if it had run once.
* **Per-batch results** group by the ``batch_id`` column, not by trigger, so
  they do not depend on how the engine cuts the input into triggers.
* **Side outputs** (quarantine, previews) come from a second query on the same
  source with its own checkpoint; quarantine rows go to an
  :class:`~tagtally.sinks.versioned.EpochLog`, overwritten on replay.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagtally.functions.guards import has_blank, rejection_reason
from tagtally.functions.tags import clean_tag_line, line_words
from tagtally.operators.history import running_history
from tagtally.operators.pairs import expand_pairs, with_rejection
from tagtally.operators.rankings import preview_per_batch, tag_profiles
from tagtally.operators.words import latest_of_batches, words_of
from tagtally.plans.documents import accepted_documents, quarantined_lines, split_parsed
from tagtally.sinks.keyed import add_counts, null_safe_semi_join, upsert
from tagtally.sinks.versioned import COMPACT_EVERY, ChangelogTable, EpochLog, SnapshotTable, partition_values
from tagtally.sources.tables import path_exists
from tagtally.streaming.readers import read_game_docs_stream, read_games_stream, read_json_lines_stream
from tagtally import schemas

# Drain everything available, then stop: finite runs, backfills and tests.
AVAILABLE_NOW = {"availableNow": True}
# A micro-batch every half second, the cadence of the live tag jobs.
HALF_SECOND = {"processingTime": "500 milliseconds"}

REJECTED = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
PERIOD = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)
BATCH_SIZES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("documents", T.LongType()),
        T.StructField("words", T.LongType()),
    ]
)
TRIGGER_WORDS = T.StructType(
    [
        T.StructField("trigger_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def counts_schema(*keys: str, key_types: dict[str, T.DataType] | None = None) -> T.StructType:
    """(*keys, count bigint); keys are strings unless typed in ``key_types``."""
    types = key_types or {}
    fields = [T.StructField(k, types.get(k, T.StringType())) for k in keys]
    return T.StructType(fields + [T.StructField("count", T.LongType())])


BATCH_WORDS = counts_schema("batch_id", "word", key_types={"batch_id": T.LongType()})


def profiles_schema(entity: str) -> T.StructType:
    entry = T.StructType([T.StructField("tag", T.StringType()), T.StructField("count", T.LongType())])
    return T.StructType(
        [T.StructField(entity, T.StringType()), T.StructField("profile", T.ArrayType(entry, False))]
    )


@dataclass(frozen=True)
class Source:
    """A stream source folder (or single file) and its rate bound per trigger."""

    path: str
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None

    def games(self, spark: SparkSession) -> DataFrame:
        return read_games_stream(spark, self.path, self.max_files_per_trigger, self.max_bytes_per_trigger)

    def game_docs(self, spark: SparkSession) -> DataFrame:
        return read_game_docs_stream(spark, self.path, self.max_files_per_trigger, self.max_bytes_per_trigger)

    def json_lines(self, spark: SparkSession) -> DataFrame:
        return read_json_lines_stream(spark, self.path, self.max_files_per_trigger, self.max_bytes_per_trigger)


def wait(queries: list[StreamingQuery]) -> None:
    """Block until every query has terminated; re-raises a query's failure."""
    for query in queries:
        query.awaitTermination()


Store = SnapshotTable | ChangelogTable


def start_query(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict, *outputs: Store | EpochLog) -> StreamingQuery:
    """Start a query whose sink writes ``outputs``, versioned by the checkpoint's micro-batch ids.

    A new checkpoint counts from 0 again, so the newer versions of an earlier
    run would hide its rows; that is refused.
    """
    if any(output.started() for output in outputs) and not path_exists(stream.sparkSession, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{checkpoint} is a new checkpoint, but its outputs hold micro-batches of an earlier one: "
            "write to new folders, seeded with the old stores' rows"
        )
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def show_first_of_batches(counts: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Print each batch's first ``rows`` counts in key order, for every batch; returns what it printed.

    counts: one row for each (batch_id, *keys).  What is printed grows with the
    batches of a trigger, not with its rows, and is fetched a part at a time.
    """
    kept = preview_per_batch(counts, keys, rows).persist()
    columns = ["batch_id", *keys, "count"]
    order = [F.col(key).asc_nulls_first() for key in columns[:-1]]
    line = F.concat_ws("|", F.lit(""), *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns], F.lit(""))
    print("|" + "|".join(columns) + "|")
    for row in kept.orderBy(*order).select(line.alias("line")).toLocalIterator(prefetchPartitions=True):
        print(row.line)
    return kept


# --------------------------------------------------------------------------- sinks


def write_changes(store: Store, changes: DataFrame, keys: list[str], epoch: int) -> None:
    """Replace the rows of the keys in ``changes`` as of micro-batch ``epoch`` (replay-safe).

    A :class:`ChangelogTable` records only the changed rows; a
    :class:`SnapshotTable` is rewritten as a whole new snapshot.
    """
    if isinstance(store, ChangelogTable):
        store.apply(changes, epoch)
    else:
        store.publish(upsert(store.before(epoch), changes, keys), epoch + 1)


def upsert_sink(store: Store, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: upsert the batch's rows into ``store`` by key."""

    def write(batch: DataFrame, epoch: int) -> None:
        write_changes(store, batch, keys, epoch)

    return write


def added_counts(old: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """New rows of the keys in ``delta``: their stored count plus the delta."""
    touched = null_safe_semi_join(old.select(*keys, "count"), delta, keys)
    return (
        touched.unionByName(delta.select(*keys, F.col("count").cast("bigint").alias("count")))
        .groupBy(*keys)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def running_totals(rows: DataFrame, keys: list[str], store: Store, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Stateful count of ``rows`` by ``keys``, upserted into ``store`` after each trigger."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return start_query(counts, "update", upsert_sink(store, keys), checkpoint, trigger, store)


def latest_period_changes(old: DataFrame, counts: DataFrame) -> DataFrame:
    """New period rows (word, batch_id, count) of the words in a trigger's counts.

    For each word of the trigger, counts of the same batch add up, a greater
    batch replaces the stored one, and an older batch leaves it alone.  Rows
    from an earlier writer (null batch_id) count as older than any batch.
    """
    this_run = old.where(F.col("batch_id").isNotNull())
    touched = null_safe_semi_join(this_run, counts, ["word"])
    per_batch = (
        touched.select("batch_id", "word", "count")
        .unionByName(counts.select("batch_id", "word", F.col("count").cast("bigint").alias("count")))
        .groupBy("batch_id", "word")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    return latest_of_batches(per_batch, "word").select("word", "batch_id", "count")


# --------------------------------------------------------------------------- word jobs


def word_totals_job(spark: SparkSession, source: Source, store: Store, checkpoint: str,
                    trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Running word totals kept in state and upserted into ``store`` by word."""
    words = words_of(source.games(spark))
    return [running_totals(words, ["word"], store, checkpoint, trigger)]


def whole_tag_totals_job(spark: SparkSession, source: Source, store: Store, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Running totals of whole tags (null tags are keys)."""
    tags = source.games(spark).select(F.explode("tags").alias("tag"))
    return [running_totals(tags, ["tag"], store, checkpoint, trigger)]


def latest_period_job(spark: SparkSession, source: Source, store: Store, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW, preview_rows: int = 0) -> list[StreamingQuery]:
    """Per word, the count of the last batch that held it, upserted after each trigger.

    ``store`` has the layout (word, batch_id, count).  With ``preview_rows``,
    each batch's first word counts in word order are printed.
    """
    words = words_of(source.games(spark), ("batch_id",))

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count")).persist()
        try:
            if preview_rows:
                show_first_of_batches(counts, ["word"], preview_rows).unpersist()
            changes = latest_period_changes(store.before(epoch), counts)
            write_changes(store, changes, ["word"], epoch)
        finally:
            counts.unpersist()

    return [start_query(words, "append", write, checkpoint, trigger, store)]


def tag_counts_job(spark: SparkSession, source: Source, totals: Store, period: Store,
                   checkpoint_root: str, trigger: dict = AVAILABLE_NOW, preview_rows: int = 10) -> list[StreamingQuery]:
    """Word totals and latest-period word counts kept in keyed stores.

    Two queries, one checkpoint each: running totals upserted into
    ``totals`` (word, count), and each trigger's per-batch counts merged into
    ``period`` (word, batch_id, count) with a preview of the first
    ``preview_rows`` counts in word order.
    """
    root = checkpoint_root.rstrip("/")
    return word_totals_job(spark, source, totals, f"{root}/totals", trigger) + latest_period_job(
        spark, source, period, f"{root}/period", trigger, preview_rows
    )


def word_counts_per_batch_job(spark: SparkSession, source: Source, store: Store, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Per-batch word counts keyed by (batch_id, word), one row per key.

    The count of each (batch_id, word) is a running total in state, so rows of
    one batch split over several triggers, or delivered late, still end up as
    one row with the batch's full count.
    """
    words = words_of(source.games(spark), ("batch_id",))
    return [running_totals(words, ["batch_id", "word"], store, checkpoint, trigger)]


def preview_job(spark: SparkSession, source: Source, log: EpochLog, checkpoint: str,
                trigger: dict = AVAILABLE_NOW, rows: int = 10) -> list[StreamingQuery]:
    """Stateless per-batch word counts; keeps and prints each batch's first ``rows`` words."""
    words = words_of(source.games(spark), ("batch_id",))

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))
        kept = show_first_of_batches(counts, ["word"], rows)
        try:
            log.write(kept, epoch)
        finally:
            kept.unpersist()

    return [start_query(words, "append", write, checkpoint, trigger, log)]


def fan_out_job(spark: SparkSession, source: Source, per_batch: Store, totals: Store,
                checkpoint: str, trigger: dict = AVAILABLE_NOW, preview_rows: int = 10) -> list[StreamingQuery]:
    """One read per trigger feeding a preview, per-batch counts and running totals.

    The trigger's word counts are computed once and cached; the preview
    prints each batch's first ``preview_rows`` words in binary order, and both
    stores add the counts to their newest snapshot below the micro-batch id,
    so each output is replay-safe on its own.
    """
    words = words_of(source.games(spark), ("batch_id",))

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count")).persist()
        try:
            show_first_of_batches(counts, ["word"], preview_rows).unpersist()
            batch_keys = ["batch_id", "word"]
            write_changes(per_batch, added_counts(per_batch.before(epoch), counts, batch_keys), batch_keys, epoch)
            word_counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
            write_changes(totals, added_counts(totals.before(epoch), word_counts, ["word"]), ["word"], epoch)
        finally:
            counts.unpersist()

    return [start_query(words, "append", write, checkpoint, trigger, per_batch, totals)]


def trigger_word_counts_job(spark: SparkSession, source: Source, log: EpochLog, checkpoint: str,
                            trigger: dict = HALF_SECOND) -> list[StreamingQuery]:
    """Word counts per wall-clock micro-batch (trigger), appended with the trigger id."""
    words = words_of(source.games(spark))

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        log.write(counts.select(F.lit(epoch).cast("bigint").alias("trigger_id"), "word", "count"), epoch)

    return [start_query(words, "append", write, checkpoint, trigger, log)]


def batch_sizes_job(spark: SparkSession, source: Source, store: Store, checkpoint: str,
                    trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Documents and word occurrences per batch_id, kept in state."""
    lines = source.games(spark).select("batch_id", clean_tag_line("tags").alias("line"))
    pieces = F.coalesce(F.when(F.col("line") != "", F.size(line_words("line"))), F.lit(0))
    sizes = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(pieces).cast("bigint").alias("words")
    )
    return [start_query(sizes, "update", upsert_sink(store, ["batch_id"]), checkpoint, trigger, store)]


# --------------------------------------------------------------------------- pair jobs


def pair_side_outputs(spark: SparkSession, marked: DataFrame, entity: str, quarantine: EpochLog | None,
                      checkpoint: str, trigger: dict, preview_rows: int) -> StreamingQuery:
    """Quarantine of rejected games and a preview of each batch's pair counts."""
    marked = marked.select("game_id", "batch_id", "arrived_at", "reason", entity, "tags")
    both = quarantine is not None and preview_rows

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist() if both else batch
        try:
            if quarantine is not None:
                rejected = batch.where(F.col("reason").isNotNull())
                quarantine.write(rejected.select("game_id", "batch_id", "arrived_at", "reason"), epoch)
            if preview_rows:
                pairs = expand_pairs(batch.where(F.col("reason").isNull()), entity, carry=("batch_id",))
                counts = pairs.groupBy("batch_id", entity, "tag").agg(F.count(F.lit(1)).alias("count"))
                show_first_of_batches(counts, [entity, "tag"], preview_rows).unpersist()
        finally:
            if both:
                batch.unpersist()

    return start_query(marked, "append", write, checkpoint, trigger, *([quarantine] if quarantine else []))


def pair_counts_job(spark: SparkSession, source: Source, entity: str, store: Store,
                    quarantine: EpochLog | None, checkpoint_root: str, trigger: dict = AVAILABLE_NOW,
                    preview_rows: int = 50) -> list[StreamingQuery]:
    """Running (entity, tag) totals upserted into ``store``, with quarantine and preview.

    Games with a blank developer are dropped, games the expansion cannot
    handle are written to ``quarantine`` with their reason, and the pairs of
    the rest are counted in state.  The store's key is (entity, tag), null-safe.
    """
    root = checkpoint_root.rstrip("/")
    marked = with_rejection(source.games(spark), entity)
    pairs = expand_pairs(marked.where(F.col("reason").isNull()), entity)
    queries = [running_totals(pairs, [entity, "tag"], store, f"{root}/totals", trigger)]
    if quarantine is not None or preview_rows:
        queries.append(pair_side_outputs(spark, marked, entity, quarantine, f"{root}/side", trigger, preview_rows))
    return queries


def publisher_profiles_job(spark: SparkSession, source: Source, totals: Store,
                           profiles: Store, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Running (publisher, tag) totals, and the profiles of publishers they touch.

    After each trigger the updated totals are upserted, then the profile of
    every publisher among them is rebuilt from the stored totals (not from
    the trigger's deltas) and upserted by publisher.
    """
    marked = with_rejection(source.games(spark), "publisher")
    pairs = expand_pairs(marked.where(F.col("reason").isNull()), "publisher")
    counts = pairs.groupBy("publisher", "tag").agg(F.count(F.lit(1)).alias("count"))

    def write(updated: DataFrame, epoch: int) -> None:
        updated = updated.persist()
        try:
            write_changes(totals, updated, ["publisher", "tag"], epoch)
            current = totals.through(epoch)
            touched = null_safe_semi_join(current, updated, ["publisher"])
            write_changes(profiles, tag_profiles(touched, "publisher"), ["publisher"], epoch)
        finally:
            updated.unpersist()

    return [start_query(counts, "update", write, checkpoint, trigger, totals, profiles)]


# Stands for "before every batch" when previous totals seed a snapshot run.
BEFORE_ALL_BATCHES = -(2**63)


def history_deltas_schema(entity: str) -> T.StructType:
    return counts_schema("batch_id", entity, "tag", key_types={"batch_id": T.LongType()})


def pair_history_job(spark: SparkSession, source: Source, entity: str, history_dir: str,
                     state_dir: str, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """After every batch, a snapshot of all running (entity, tag) totals.

    For each batch id of a trigger, the partition ``batch_id=<b>`` of
    ``history_dir`` receives every key seen at or before b with its count up
    to b.  ``state_dir`` keeps the running totals after each trigger (a
    snapshot table) and the per-batch counts of each trigger (an epoch log).

    Batches normally arrive in rising order; then each trigger only adds its
    own partitions, seeded by the running totals.  When a trigger holds rows
    of a batch at or below one already written, every snapshot from that
    batch on is rebuilt from the per-batch counts, so late rows are counted
    in every snapshot they belong to.  Partitions are rewritten whole from
    versioned state, so a replayed trigger writes the same rows.
    """
    games = source.games(spark)
    # Every delivered row names a batch, also rows the pair count drops.
    marked = games.select(
        "batch_id", entity, "tags",
        F.when(~has_blank("developer"), F.coalesce(rejection_reason(entity), F.lit(""))).alias("reason"),
    )
    keys = [entity, "tag"]
    state = state_dir.rstrip("/")
    totals = SnapshotTable(spark, f"{state}/totals", counts_schema(entity, "tag"))
    deltas = EpochLog(spark, f"{state}/per_batch", history_deltas_schema(entity), COMPACT_EVERY)

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            trigger_batches = sorted(r.batch_id for r in batch.select("batch_id").distinct().collect())
            if not trigger_batches:
                return
            pairs = expand_pairs(batch.where(F.col("reason") == ""), entity, carry=("batch_id",))
            per_batch = pairs.groupBy("batch_id", *keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            deltas.write(per_batch, epoch)
            written = partition_values(spark, history_dir, "batch_id")
            first = trigger_batches[0]
            base = totals.before(epoch)
            if written and first <= written[-1]:
                # Late rows: rebuild every snapshot from the first touched batch on.
                all_deltas = deltas.read(below=epoch + 1)
                base = (
                    all_deltas.where(F.col("batch_id") < first)
                    .groupBy(*keys)
                    .agg(F.sum("count").cast("bigint").alias("count"))
                )
                # A batch's counts may span several triggers' entries of the log.
                recent = (
                    all_deltas.where(F.col("batch_id") >= first)
                    .groupBy("batch_id", *keys)
                    .agg(F.sum("count").cast("bigint").alias("count"))
                )
                targets = sorted({b for b in written if b >= first} | set(trigger_batches))
            else:
                recent = per_batch
                targets = trigger_batches
            seeded = base.select(F.lit(BEFORE_ALL_BATCHES).alias("batch_id"), *keys, "count").unionByName(
                recent.select("batch_id", *keys, "count")
            )
            batch_ids = spark.createDataFrame([(b,) for b in [BEFORE_ALL_BATCHES, *targets]], "batch_id bigint")
            writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
            snapshots = running_history(seeded, batch_ids, keys, cluster_into=writers).where(
                F.col("batch_id") != BEFORE_ALL_BATCHES
            )
            (
                snapshots.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(history_dir)
            )
            trigger_totals = per_batch.groupBy(*keys).agg(F.sum("count").alias("count"))
            totals.publish(add_counts(totals.before(epoch), trigger_totals, keys), epoch + 1)
        finally:
            batch.unpersist()

    return [start_query(marked, "append", write, checkpoint, trigger, totals, deltas)]


def read_history(spark: SparkSession, history_dir: str, entity: str) -> DataFrame:
    """(batch_id, entity, tag, count) from a history folder written by :func:`pair_history_job`."""
    schema = T.StructType(
        [
            T.StructField(entity, T.StringType()),
            T.StructField("tag", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(history_dir).select("batch_id", entity, "tag", "count")


# --------------------------------------------------------------------------- delivery and ingest


def deliver_games_job(spark: SparkSession, source: Source, sink_dir: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Feed the catalog into a Parquet sink at a bounded rate, every row exactly once.

    The file sink records committed files in its own log, so a restart never
    delivers a row twice, and readers of ``sink_dir`` see committed files only.
    """
    query = (
        source.games(spark)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return [query]


def ingest_game_docs_job(spark: SparkSession, source: Source, accepted: EpochLog, quarantine: EpochLog,
                         checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Parse raw export lines once per trigger; append typed documents and quarantined lines.

    Both outputs are written per micro-batch id and overwritten on replay, so
    every line lands exactly once in one of them, across stops and restarts.
    """
    parsed = split_parsed(source.game_docs(spark))

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            accepted.write(accepted_documents(batch), epoch)
            quarantine.write(quarantined_lines(batch), epoch)
        finally:
            batch.unpersist()

    return [start_query(parsed, "append", write, checkpoint, trigger, accepted, quarantine)]


def typed_docs_log(spark: SparkSession, path: str) -> EpochLog:
    return EpochLog(spark, path, schemas.TYPED_DOCS, COMPACT_EVERY)
