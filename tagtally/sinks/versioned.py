"""Versioned tables on plain files.

Parquet folders cannot be updated in place, so a keyed store is kept as a
sequence of immutable snapshots ``<table>/v=<version>``.  A snapshot counts as
published once Spark's job commit has written its ``_SUCCESS`` marker; readers
always take the newest published snapshot, so they see the old or the new
store, never a mix.

Streaming sinks use the micro-batch id as the version: a batch replayed after
a failure rebuilds its snapshot from the newest snapshot *below* its id and
overwrites its own folder, which makes the write idempotent.

:class:`EpochLog` is the append-only counterpart: each micro-batch writes its
rows to ``<log>/epoch=<id>``, overwritten on replay, and readers take the
published epochs only.

Folder listings go through the Hadoop FileSystem API, so any storage Spark
can write to (HDFS, object stores, local disks) works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _published_children(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Numbered child folders ``<prefix><n>`` of ``path`` that hold a _SUCCESS marker.

    One glob for the markers finds them all, instead of a call per folder.
    """
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    jvm = spark.sparkContext._jvm
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, f"{prefix}*/{SUCCESS}")) or []
    found: dict[int, str] = {}
    for status in markers:
        folder = status.getPath().getParent()
        try:
            number = int(folder.getName()[len(prefix):])
        except ValueError:
            continue
        found[number] = folder.toString()
    return found


def _delete_if_made(spark: SparkSession, path: str) -> None:
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class SnapshotTable:
    """A keyed store kept as published, immutable snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.seed = seed
        self._written: set[int] = set()

    def versions(self) -> dict[int, str]:
        return _published_children(self.spark, self.path, "v=")

    def started(self) -> bool:
        """Whether anything has been published here."""
        return self.latest_version() is not None

    def latest_version(self, below: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if below is None or v < below]
        return max(candidates) if candidates else None

    def read(self, below: int | None = None) -> DataFrame:
        """The newest published snapshot (below ``below`` if given), else the seed, else empty."""
        version = self.latest_version(below)
        if version is not None:
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")
        if self.seed is not None:
            return self.seed.select(*[c.name for c in self.schema.fields])
        return self.spark.createDataFrame([], self.schema)

    def before(self, epoch: int) -> DataFrame:
        """The store as written by the micro-batches before ``epoch`` (snapshot ``epoch`` or older)."""
        return self.read(below=epoch + 1)

    def through(self, epoch: int) -> DataFrame:
        """The store including micro-batch ``epoch`` (snapshot ``epoch + 1`` or older)."""
        return self.read(below=epoch + 2)

    def publish(self, df: DataFrame, version: int, keep: int = 2) -> None:
        """Write ``df`` as snapshot ``version``; prune this writer's older snapshots.

        Only snapshots written by this object are ever removed, and the newest
        ``keep`` of them stay, so a reader holding the previous one finishes.
        """
        df.select(*[c.name for c in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/v={version}"
        )
        self._written.add(version)
        for old in sorted(self._written)[:-keep]:
            _delete_if_made(self.spark, f"{self.path}/v={old}")
            self._written.discard(old)


# Micro-batches between compactions of the append-only logs and changelog tables.
COMPACT_EVERY = 20


class EpochLog:
    """An append-only table written one micro-batch at a time, replay-safe.

    Each micro-batch writes its rows to ``epoch=<id>``, overwritten if the
    micro-batch is replayed; readers take published epochs only.  With
    ``compact_every``, every that many micro-batches the epochs written since
    the previous compaction are merged into one segment ``compacted=<n>``
    (rows of the epochs from the previous segment up to ``n``), and this
    writer's epoch folders that two segments cover are removed.  Each row is
    compacted once, and a long-running log keeps few, larger files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, compact_every: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.compact_every = compact_every
        self._written: set[int] = set()
        self._compacted: list[int] = []

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*[c.name for c in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/epoch={epoch}"
        )
        self._written.add(epoch)
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            # Earlier segments only: a replay must not read the folder it rewrites.
            earlier = [c for c in self._segments() if c <= epoch]
            since = max(earlier) if earlier else None
            paths = list(self.epochs(below=epoch + 1, since=since).values())
            rows = self._read_paths(paths)
            rows.write.mode("overwrite").parquet(f"{self.path}/compacted={epoch + 1}")
            if epoch + 1 not in self._compacted:
                self._compacted.append(epoch + 1)
            if len(self._compacted) >= 2:
                covered = self._compacted[-2]
                for old in sorted(e for e in self._written if e < covered):
                    _delete_if_made(self.spark, f"{self.path}/epoch={old}")
                    self._written.discard(old)

    def started(self) -> bool:
        """Whether any micro-batch has been written here."""
        return bool(self.epochs() or self._segments())

    def _segments(self) -> dict[int, str]:
        return _published_children(self.spark, self.path, "compacted=")

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def epochs(self, below: int | None = None, since: int | None = None) -> dict[int, str]:
        """Published epochs in [since, below) and their folders."""
        epochs = _published_children(self.spark, self.path, "epoch=")
        return {
            e: path
            for e, path in sorted(epochs.items())
            if (below is None or e < below) and (since is None or e >= since)
        }

    def read(self, below: int | None = None, since: int | None = None) -> DataFrame:
        """Rows of the published epochs in [since, below) (open ends when not given)."""
        if since is not None:
            return self._read_paths(list(self.epochs(below, since).values()))
        segments = self._segments()
        usable = sorted(c for c in segments if below is None or c <= below)
        last = usable[-1] if usable else None
        paths = [segments[c] for c in usable] + list(self.epochs(below, last).values())
        return self._read_paths(paths)


class ChangelogTable:
    """A keyed store kept as a compacted snapshot plus the changes of each micro-batch.

    A micro-batch appends only the rows of the keys it changed (overwritten if
    the micro-batch is replayed), so writing costs the size of the change,
    not of the store.  Readers take the newest compacted snapshot and, for
    every key changed since, the row of the latest micro-batch.  Every
    ``compact_every`` micro-batches the merged store is published as a new
    snapshot, which bounds the changes a reader has to merge.  Keys match
    null-safely; stored rows of keys never changed (duplicates included) stay
    as they are.

    live: an SQL condition on a key's newest row; a key that fails it is gone
    from the store, and from its files at the next compaction.
    """

    EPOCH = "_epoch"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 seed: DataFrame | None = None, compact_every: int = COMPACT_EVERY, live: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.live = live
        self.keys = keys
        self.compact_every = compact_every
        self.snapshots = SnapshotTable(spark, f"{self.path}/compacted", schema, seed)
        change_fields = list(schema.fields) + [T.StructField(self.EPOCH, T.LongType())]
        self.changes = EpochLog(spark, f"{self.path}/changes", T.StructType(change_fields))
        self._written: set[int] = set()
        self._compacted: list[int] = []

    def read(self, below: int | None = None) -> DataFrame:
        """The store as of micro-batches before ``below`` (all of them if None).

        Snapshot ``v`` holds micro-batches before ``v``, so any snapshot up
        to ``below`` can serve as the base.
        """
        return self._state(below, below)

    def next_epoch(self) -> int:
        """The first micro-batch id that no earlier run has written."""
        return max([-1, *self.changes.epochs(), *(v - 1 for v in self.snapshots.versions())]) + 1

    def _state(self, below: int | None, newest_snapshot: int | None) -> DataFrame:
        merged = self._merged(below, newest_snapshot)
        return merged.where(self.live) if self.live else merged

    def _merged(self, below: int | None, newest_snapshot: int | None) -> DataFrame:
        from pyspark.sql import functions as F

        from tagtally.sinks.keyed import latest_row_per_key, upsert

        columns = [c.name for c in self.schema.fields]
        snapshot_below = None if newest_snapshot is None else newest_snapshot + 1
        base_version = self.snapshots.latest_version(snapshot_below)
        base = self.snapshots.read(snapshot_below).select(*columns)
        epochs = self.changes.epochs(below=below, since=base_version)
        if not epochs:
            return base
        changed = self.spark.read.schema(self.changes.schema).parquet(*epochs.values())
        if len(epochs) == 1:
            # One micro-batch writes each key once.
            latest = changed.select(*columns)
        else:
            values = [c for c in columns if c not in self.keys]
            latest = latest_row_per_key(changed, self.keys, [self.EPOCH], values).select(*columns)
        if base_version is None and self.snapshots.seed is None:
            return latest
        return upsert(base, latest, self.keys).select(*[F.col(c) for c in columns])

    def started(self) -> bool:
        """Whether any micro-batch has been written here."""
        return self.changes.started() or self.snapshots.started()

    def before(self, epoch: int) -> DataFrame:
        """The store as written by the micro-batches before ``epoch``."""
        return self.read(below=epoch)

    def through(self, epoch: int) -> DataFrame:
        """The store including micro-batch ``epoch``."""
        return self.read(below=epoch + 1)

    def apply(self, rows: DataFrame, epoch: int) -> None:
        """Record the changed rows of micro-batch ``epoch``; compact periodically."""
        from pyspark.sql import functions as F

        columns = [c.name for c in self.schema.fields]
        self.changes.write(rows.select(*columns, F.lit(epoch).cast("bigint").alias(self.EPOCH)), epoch)
        self._written.add(epoch)
        if (epoch + 1) % self.compact_every == 0:
            # Built from older snapshots only: a replay must not read the folder it rewrites.
            self.snapshots.publish(self._state(epoch + 1, epoch), epoch + 1)
            if epoch + 1 not in self._compacted:
                self._compacted.append(epoch + 1)
            self._prune()

    def _prune(self) -> None:
        """Drop this writer's change folders that two published snapshots already cover.

        The newest two snapshots stay readable with the changes made after
        them, so a reader that started before the latest compaction finishes.
        """
        if len(self._compacted) < 2:
            return
        covered = self._compacted[-2]
        for epoch in sorted(e for e in self._written if e < covered):
            _delete_if_made(self.spark, f"{self.changes.path}/epoch={epoch}")
            self._written.discard(epoch)


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of the ``<column>=<value>`` folders directly under ``path``."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                values.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(values)
