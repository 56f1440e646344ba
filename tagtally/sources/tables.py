"""Fixed-schema batch readers.

A catalog folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema, so a file with a drifted schema fails loudly
instead of being silently re-typed, and Parquet column pruning and filter
pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """The delivered catalog: one row per delivered document, repeats kept."""
    return spark.read.schema(schemas.GAMES).parquet(path)


def read_game_docs(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON export lines (line_id, body, source_file, received_at)."""
    return spark.read.schema(schemas.GAME_DOCS).parquet(path)


def read_word_store(spark: SparkSession, path: str) -> DataFrame:
    """A word store (word, count, updated_at) as an earlier run left it."""
    return spark.read.schema(schemas.WORD_STORE).parquet(path)


def read_pair_store(spark: SparkSession, path: str) -> DataFrame:
    """A pair store (publisher, tag, count, updated_at) as an earlier run left it."""
    return spark.read.schema(schemas.PAIR_STORE).parquet(path)


class Catalog:
    """The tables of one catalog folder, each read with its declared schema.

    A table is ``<root>/<table>.parquet`` (a file or a folder of Parquet
    files); a plain ``<root>/<table>`` folder is accepted too.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        preferred = f"{self.root}/{table}.parquet"
        if not path_exists(self.spark, preferred) and path_exists(self.spark, f"{self.root}/{table}"):
            return f"{self.root}/{table}"
        return preferred

    def games(self) -> DataFrame:
        return read_games(self.spark, self.path("games"))

    def game_docs(self) -> DataFrame:
        return read_game_docs(self.spark, self.path("game_docs"))

    def word_totals_store(self) -> DataFrame:
        return read_word_store(self.spark, self.path("word_totals_store"))

    def word_period_store(self) -> DataFrame:
        return read_word_store(self.spark, self.path("word_period_store"))

    def publisher_tag_store(self) -> DataFrame:
        return read_pair_store(self.spark, self.path("publisher_tag_store"))

    def developer_tag_store(self) -> DataFrame:
        return read_pair_store(self.spark, self.path("developer_tag_store"))
