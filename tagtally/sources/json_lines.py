"""JSON Lines files, read line by line as the catalog's exporter writes them.

Spark's line reader drops a byte-order mark at the start of a file, although a
mark makes its line malformed.  The mark is therefore looked up in the files
themselves and put back in front of their first lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally import schemas
from tagtally.sources.game_docs import parse_game_docs

LINES = T.StructType([T.StructField("value", T.StringType())])
MARK = "\ufeff"


def with_origin(lines: DataFrame) -> DataFrame:
    """(body, file, start): each line with its file and where the part of the file that held it starts."""
    return lines.select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )


def marked_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Those of the files that start with a byte-order mark, spelled as Spark's file metadata does.

    Three bytes of each file are read.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def name_if_marked(file: str) -> str | None:
        # From the URI for its escapes, and from text again because file:/// is file:/ in the metadata.
        path = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString())
        stream = path.getFileSystem(conf).open(path)
        try:
            return path.toUri().toString() if all(stream.read() == byte for byte in MARK.encode()) else None
        finally:
            stream.close()

    with ThreadPoolExecutor(32) as pool:
        return [name for name in pool.map(name_if_marked, files) if name]


def restore_marks(lines: DataFrame, files: list[str]) -> DataFrame:
    """The lines (body) with the dropped byte-order marks back in front of the files' first lines."""
    marked = marked_files(lines.sparkSession, files)
    if not marked:
        return lines.select("body")
    first_part = F.col("file").isin(marked) & (F.col("start") == 0)
    # Lines keep their order within the part of a file that one task reads.
    order = Window.partitionBy("file").orderBy("place")
    first = lines.where(first_part).withColumn("place", F.monotonically_increasing_id())
    first = first.withColumn("place", F.row_number().over(order))
    body = F.when(F.col("place") == 1, F.concat(F.lit(MARK), F.col("body"))).otherwise(F.col("body"))
    return lines.where(~first_part).select("body").unionByName(first.select(body.alias("body")))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """(body): every line of the JSON Lines files under a path, repeated and blank ones included."""
    lines = spark.read.schema(LINES).text(path)
    return restore_marks(with_origin(lines), lines.inputFiles())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed games and a reason for each line (body); see :func:`parse_game_docs`."""
    return parse_game_docs(lines.select(F.lit(None).alias("line_id"), "body"), ("body",), details=True).drop("line_id")


def exported_games(parsed: DataFrame) -> DataFrame:
    """Games of the lines that parsed."""
    return parsed.where(F.col("reason").isNull()).select(*schemas.EXPORTED_GAMES.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """(body, reason) of the lines that did not parse."""
    return parsed.where(F.col("reason").isNotNull()).select(*schemas.REJECTED_LINES.names)
