"""Lines that may be similar, found by the rarest runs of three words that they share.

An edit changes at most three runs of a line.  So of two similar lines, each has
a known number of runs at most that the other lacks, and among one more of its
rarest runs is one that both have.  Most lines need no more for that than runs
that no other line has, and drop out at once.

To count the runs, tasks work through chunks of lines.  They send the hashes of
a chunk's runs to the parts that count them, and get those back that occur
elsewhere too.  Two runs with one hash only add lines to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import WHITE_SPACE, mixed, shingles, word_hashes

# Letters of all texts for each part that counts runs, about two million words.
PART_LETTERS = 12_000_000
MAX_PARTS = 1 << 16
# A chunk ends at so many lines, so that two bytes name a line, or at so many runs.
CHUNK_LINES = 1 << 16
CHUNK_RUNS = 2_000_000
SLICE = 2000

# Rows of runs have the lines they belong to; the row of a chunk's lines has their ids, words and runs instead.
MESSAGE = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("owners", pa.binary()), ("runs", pa.binary()), ("counts", pa.binary())])
MESSAGE_SQL = "part int, chunk long, owners binary, runs binary, counts binary"
ENTRY = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("code", pa.int32())])


def lines_and_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each line, and line and hash of every run; the lines are normalised and end in a line break."""
    text = "".join(column.to_pylist()).encode()
    codes = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(codes == 10)
    n = np.diff(np.searchsorted(np.flatnonzero(codes == 32), ends), prepend=0) + 1
    words, owner = word_hashes(text, WHITE_SPACE), np.repeat(np.arange(len(n)), n)
    within = owner[:-2] == owner[2:]
    # A word changed in the middle of five leaves no run, but the rest of the line.
    five = np.flatnonzero(n == 5)
    start = (np.cumsum(n) - n)[five]
    rest = np.zeros(len(five), np.uint64)
    for k in (0, 1, 3, 4):
        rest = mixed(rest + words[start + k])
    return n, np.concatenate((owner[:-2][within], five)), np.concatenate((shingles(words, 3)[within], rest))


def chunk_messages(chunk: int, parts: int, ids: list, lengths: list, keys: list) -> pa.RecordBatch:
    """A chunk's distinct runs, cut by part, and a row with its lines."""
    n = np.concatenate(lengths)
    keys = np.concatenate(keys)
    owners = (keys >> np.uint64(48)).astype(np.uint16)
    part = (((keys >> np.uint64(32)) & np.uint64(0xFFFF)) * np.uint64(parts) >> np.uint64(16)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    owners_by_part, runs = owners[order], keys[order].astype(np.uint32)
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    lines = np.concatenate((np.concatenate(ids), n, np.bincount(owners, minlength=len(n)))).astype(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([*filled, chunk % parts], pa.int32()), pa.array([chunk] * (len(filled) + 1), pa.int64()),
        pa.array([*(owners_by_part[edges[p] : edges[p + 1]].tobytes() for p in filled), None], pa.binary()),
        pa.array([*(runs[edges[p] : edges[p + 1]].tobytes() for p in filled), lines.tobytes()], pa.binary()),
        pa.nulls(len(filled) + 1, pa.binary()),
    ], schema=MESSAGE)


def send_runs(parts: int):
    """A ``mapInArrow`` function from (id, line) to the messages of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, lengths, keys, lines, runs = [], [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                piece = batch.slice(start, SLICE)
                if lines + piece.num_rows > CHUNK_LINES or runs > CHUNK_RUNS:
                    yield chunk_messages(chunk, parts, ids, lengths, keys)
                    chunk, ids, lengths, keys, lines, runs = chunk + 1, [], [], [], 0, 0
                n, owner, found = lines_and_runs(piece.column(1))
                ids.append(piece.column(0).to_numpy())
                lengths.append(n)
                keys.append(np.unique((owner + lines).astype(np.uint64) << np.uint64(48) | found >> np.uint64(16)))
                lines, runs = lines + len(n), runs + len(keys[-1])
        if lines:
            yield chunk_messages(chunk, parts, ids, lengths, keys)

    return run


def return_shared(table: pa.Table) -> pa.Table:
    """Of the runs of one part, those that occur more than once, with their counts; rows of lines pass."""
    rows = table.to_pylist()
    sent = [row for row in rows if row["owners"] is not None]
    runs = np.concatenate([np.frombuffer(row["runs"], np.uint32) for row in sent] or [np.zeros(0, np.uint32)])
    order = np.argsort(runs)
    first = np.flatnonzero(np.concatenate(([True], np.diff(runs[order]) != 0))) if len(runs) else np.zeros(0, np.int64)
    times = np.diff(first, append=len(runs))
    counts = np.empty(len(runs), np.uint16)
    counts[order] = np.repeat(np.minimum(times, 0xFFFF), times)
    at = 0
    for row in sent:
        owners = np.frombuffer(row["owners"], np.uint16)
        own = slice(at, at + len(owners))
        shared, at = counts[own] > 1, at + len(owners)
        row.update(owners=owners[shared].tobytes(), runs=runs[own][shared].tobytes(), counts=counts[own][shared].tobytes())
    return pa.Table.from_pylist([row for row in rows if row["runs"]], schema=MESSAGE)


def rarest_runs(table: pa.Table) -> pa.Table:
    """Rows (block, id, code) for the shared ones among as many of each line's rarest runs as similar lines need."""
    rows = sorted(table.to_pylist(), key=lambda row: row["part"])
    ids, n, distinct = np.frombuffer(next(row["runs"] for row in rows if row["owners"] is None), np.int64).reshape(3, -1)
    rows = [row for row in rows if row["owners"] is not None]
    if not rows:
        return ENTRY.empty_table()
    owners, runs, counts = (np.concatenate([np.frombuffer(row[name], kind) for row in rows]) for name, kind in
                            (("owners", np.uint16), ("runs", np.uint32), ("counts", np.uint16)))
    parts = np.repeat([row["part"] for row in rows], [len(row["runs"]) // 4 for row in rows])
    rank = owners.astype(np.uint64) << np.uint64(48) | counts.astype(np.uint64) << np.uint64(32) | runs
    order = np.argsort(rank, kind="stable")
    shared = np.bincount(owners, minlength=len(n))
    # Runs that a similar line can lack: three for each edit, and those for one edit more if the other line is longer.
    needed = 3 * (n // 5) + np.maximum(n % 5 - 2, 0) + 1 - (distinct - shared)
    line = owners[order]
    kept = np.arange(len(line)) - (np.cumsum(shared) - shared)[line] < needed[line]
    line, order = line[kept], order[kept]
    block = parts[order].astype(np.int64) << 32 | runs[order].astype(np.int64)
    return pa.Table.from_arrays([pa.array(block), pa.array(ids[line]), pa.array(n[line].astype(np.int32))], schema=ENTRY)


def shared_blocks(entries: DataFrame) -> DataFrame:
    """Rows (block, id, code) of the blocks with several items; of blocks with the same items, one stays."""
    block = Window.partitionBy("block")
    held = entries.repartition("block").distinct().select(
        "id", "code", F.count("*").over(block).alias("n"), F.min("id").over(block).alias("least"), F.expr("bit_xor(id)").over(block).alias("all")
    )
    return held.where("n > 1").select(F.xxhash64("n", "least", "all").alias("block"), "id", "code").distinct()


def blocks_of_lines(lines: DataFrame) -> DataFrame:
    """Rows (block, id, code) in which any two similar lines meet; the code is the number of words.

    lines: id and normalised line, of five words or more, each once.  Lines are similar if
    at most a fifth of the longer one's words have to be changed.
    """
    letters = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    parts = min(MAX_PARTS, letters // PART_LETTERS + 1)
    sent = lines.select("id", F.concat("line", F.lit("\n"))).mapInArrow(send_runs(parts), MESSAGE_SQL)
    shared = sent.groupBy("part").applyInArrow(return_shared, MESSAGE_SQL)
    return shared_blocks(shared.groupBy("chunk").applyInArrow(rarest_runs, "block long, id long, code int"))
