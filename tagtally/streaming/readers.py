"""Streaming readers with declared schemas and a bounded rate.

A source is a folder (or glob) of Parquet files that keeps receiving new
files; a single file path is accepted too.  The rate per trigger is bounded by
``max_files_per_trigger`` and/or ``max_bytes_per_trigger``; the bound changes
how many triggers there are, never which rows arrive.  Source progress lives
in each query's checkpoint, so a restart resumes after the last committed
trigger and never re-reads a committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally import schemas
from tagtally.sources.json_lines import LINES, with_origin


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob matching it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def _reader(spark: SparkSession, schema, max_files_per_trigger, max_bytes_per_trigger):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader


def read_games_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The catalog as a stream with its fixed schema."""
    reader = _reader(spark, schemas.GAMES, max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(stream_path(spark, source))


def read_game_docs_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw JSON export lines as a stream with their fixed schema."""
    reader = _reader(spark, schemas.GAME_DOCS, max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(stream_path(spark, source))


def read_json_lines_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The lines of JSON Lines files as a stream, with the place each came from."""
    reader = _reader(spark, LINES, max_files_per_trigger, max_bytes_per_trigger)
    return with_origin(reader.text(stream_path(spark, source)))
