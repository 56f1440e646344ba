"""Declared schemas of the catalog tables and of the result stores.

Every reader in the library uses one of these; nothing is inferred.
"""

from pyspark.sql import types as T

STRINGS = T.ArrayType(T.StringType(), containsNull=True)

GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("developer", STRINGS),
        T.StructField("publisher", STRINGS),
        T.StructField("tags", STRINGS),
        T.StructField("release_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GAME_DOCS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Word stores: running totals and latest-period counts, keyed by word.
WORD_STORE = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Pair stores. The developer store was written with the developer name in a
# column called ``publisher``, so both stores share this layout on disk.
PAIR_STORE = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TYPED_DOCS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("developer", STRINGS),
        T.StructField("publisher", STRINGS),
        T.StructField("tags", STRINGS),
    ]
)

# Typed documents of an export in JSON Lines, which has no line ids.
EXPORTED_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("developer", STRINGS),
        T.StructField("publisher", STRINGS),
        T.StructField("tags", STRINGS),
        T.StructField("release_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

REJECTED_LINES = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
