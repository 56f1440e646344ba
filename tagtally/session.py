"""Session construction and the shared work folder.

Streaming checkpoints, store versions and lineage cuts must live on storage
that every executor and a restarted driver can reach.  The cluster names that
folder in ``spark.checkpoint.dir``; :func:`shared_dir` reads it from the
session.  Only a single-machine session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults that suit the jobs at any size: adaptive execution coalesces the
# small shuffles of the count jobs and splits skewed partitions of the joins;
# the RocksDB provider keeps large streaming state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tagtally",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """True for a single-machine session (``local`` master)."""
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a single-machine session with no folder configured, a private folder
    is created and registered as the checkpoint folder; on a cluster an unset
    ``spark.checkpoint.dir`` is an error, because a machine-local folder would
    not survive the loss of that machine.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: streaming jobs and store snapshots need "
                "a folder on shared storage"
            )
        root = tempfile.mkdtemp(prefix="tagtally-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Whether Spark removes the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, stored in a fresh folder under the shared checkpoint folder and read from there.

    Later steps neither repeat the work behind them nor lose it with an executor.
    So nothing needs the shuffle files behind the rows any more, and they are
    removed at once; otherwise those of all steps would fill the disks together.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
