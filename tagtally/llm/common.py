"""Helpers that the text operators share: lineage cuts, checked broadcasts, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.session import written

# Rows of two or three narrow columns; about 50 MB as a broadcast relation.
BROADCAST_ROWS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    The written copy survives lost executors and cuts the lineage, so later
    steps never repeat the work behind it.
    """
    return written(df, name)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, already written table for broadcast when its row count allows it.

    A larger table is returned as it is, and the join shuffles instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_by_key(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of rows with a written table that has one row for each key.

    count: the table's column that tells how many of the rows have the key.  Keys
    with over a thousandth of all rows, at most a thousand, are broadcast, so
    that no task gets all rows of such a key.  The others are shuffled.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(table.where(F.col(count) > total / 1000))
    rest = rows.join(frequent.select(*keys), keys, "left_anti").join(table, keys)
    return rows.join(frequent, keys).unionByName(rest)


def rows_out(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    """A record batch of the given schema from row tuples."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema
    )


def per_row(schema: pa.Schema, handle: Callable[..., list[tuple]], flush: int = 2000) -> Callable:
    """A ``mapInArrow`` function that calls ``handle`` with each row's columns.

    ``handle`` returns the output rows of one input row; they leave in batches,
    so a task holds one input batch and a few thousand output rows at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, flush):
                part = batch.slice(start, flush)
                found: list[tuple] = []
                for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    found.extend(handle(*row))
                yield rows_out(schema, found)

    return run


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and slices of them behave as random."""
    values = (values ^ (values >> _HALF)) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd number and of its inverse, modulo 2**64."""
    columns = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        found = np.ones(1, np.uint64)
        for k in range(bits):
            found = np.concatenate((found, found * np.uint64(pow(base, 2**k, 2**64))))
        columns.append(found)
    return tuple(columns)


def word_hashes(text: bytes, gaps: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """64-bit hashes of a text's words, in order.

    gaps: for each byte value, whether it separates words.  The hash is a
    polynomial in the word's bytes, taken for all words at once from running sums.
    """
    codes = np.frombuffer(text, np.uint8)
    outside = np.concatenate(([True], gaps[codes], [True]))
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(20, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[codes] * powers[: len(codes)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run of its own."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    found = np.full(count, width, np.uint64)
    for k in range(width):
        found = (found ^ words[k : k + count]) * _MIX
        found ^= found >> _HALF
    return found
