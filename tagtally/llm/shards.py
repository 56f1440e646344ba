"""Shards of nearly equal size that never split a group of equal texts.

Groups lie in the order of a hash of their text.  The smallest shard capacity
for which a greedy left-to-right filling needs no more than the wanted number
of shards is found by binary search, and the cuts are made there (minimax
contiguous partition).  A group that fills a shard alone sets that capacity, so
the groups before and after it are then cut again, each at their own least one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtally.llm.common import materialise

# The order of the groups is summed up in two to this power equal ranges of the hash.
RANGE_BITS = 14
# A range in which a cut may fall is cut into this many equal parts, again as a power of two.
FINER_BITS = 10
# Documents are numbered within slices of about this many rows.
SLICE_ROWS = 100_000


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Index after the last group of each shard when each takes all that fits.

    ends: running total of the group sizes.
    """
    cuts, filled = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        cuts.append(at)
        filled = int(ends[at - 1]) if at else 0
    return np.array(cuts)


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity at which the greedy filling places every group."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def lower_bound(units: np.ndarray, floor: int, shards: int) -> tuple[int, list[int]]:
    """A capacity that no filling can do without, and the ranges that its cuts would split.

    units: columns start, width, size and number of groups of each range, in order.
    The filling may cut a range of several groups anywhere, so it gets at least
    as far as one that keeps groups whole.
    """
    ends = np.cumsum(units[:, 2])
    total, several = int(ends[-1]), units[:, 3] > 1

    def split(capacity: int) -> list[int] | None:
        filled, found = 0, []
        for _ in range(shards):
            filled += capacity
            if filled >= total:
                return found
            at = int(np.searchsorted(ends, filled, side="right"))
            start = int(ends[at - 1]) if at else 0
            if several[at] and filled > start:
                found.append(at)
            else:
                filled = start
        return None

    low, high = floor, total
    while low < high:
        middle = (low + high) // 2
        if split(middle) is None:
            low = middle + 1
        else:
            high = middle
    return low, split(low) or []


def range_totals(groups: DataFrame, ranges: list[tuple[int, int]], bits: int) -> np.ndarray:
    """Start, width, size and number of groups of the filled parts of hash ranges.

    ranges: start and width of each range, the width in bits.  Each is cut into 2**bits parts.
    """
    part = F.lit(None).cast("struct<start: long, width: int>")
    for start, width in ranges:
        left = max(0, width - bits)
        inside = F.col("group").between(start, start + (1 << width) - 1)
        part = F.when(inside, F.struct(F.col("group").bitwiseAND(F.lit(-1 << left)).alias("start"), F.lit(left).alias("width"))).otherwise(part)
    parts = groups.select(part.alias("part"), "size").where("part is not null")
    rows = parts.groupBy("part.start", "part.width").agg(F.sum("size"), F.count("*")).collect()
    return np.array([tuple(row) for row in rows], np.int64).reshape(-1, 4)


def least_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity, and the hash values at which each shard after the first begins.

    groups: written table (group long, size long).  The driver sees totals of
    hash ranges only.  Those in which a cut may fall are cut finer until whole
    ranges fill the shards as well as single groups could, which is exact.
    """
    units = range_totals(groups, [(-(2**63), 64)], RANGE_BITS)
    if not len(units):
        return 0, []
    most = groups.agg(F.max("size")).first()[0]
    floor = max(most, -(-int(units[:, 2].sum()) // shards))
    while True:
        units = units[np.argsort(units[:, 0])]
        capacity, split = lower_bound(units, floor, shards)
        if least_capacity(units[:, 2], shards) == capacity:
            break
        finer = range_totals(groups, [(int(start), int(width)) for start, width in units[split, :2]], FINER_BITS)
        units = np.concatenate((np.delete(units, split, axis=0), finer))
    cuts = greedy_cuts(np.cumsum(units[:, 2]), capacity, shards)
    return capacity, [int(units[at, 0]) for at in cuts[:-1] if at < len(units)]


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Hash values at which each shard after the first begins, with even shards around large groups.

    No shard exceeds the least capacity.  Where one group alone sets it, the
    groups on each side share the other shards in proportion to their bytes.
    """
    capacity, starts = least_cuts(groups, shards)
    large = groups.where(F.col("size") == capacity).agg(F.min("group")).first()[0]
    if large is None or shards < 3:
        return starts
    left, right = groups.where(F.col("group") < large), groups.where(F.col("group") > large)
    before, after = (side.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] for side in (left, right))
    # With at least as many shards as the filling above gave it, a side stays within the capacity.
    fewest = sum(start <= large for start in starts)
    most = shards - 1 - (len(starts) - fewest)
    shares = range(fewest, most + 1) if before and after else [shards - 1 if before else 0]
    share = min(shares, key=lambda n: max(before / max(n, 1), after / max(shards - 1 - n, 1)))
    cuts = [*find_cuts(left, share), large] if before else []
    return [*cuts, large + 1, *find_cuts(right, shards - 1 - share)] if after else cuts


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, group, shard, slot.

    size is the UTF-8 length of the text plus 1; a null text is an empty one.
    The shard sizes are as equal as whole groups of equal texts, in hash order,
    allow.  slot numbers the documents of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )
    narrow = materialise(narrow, "sizes")
    groups = materialise(narrow.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    shard = F.lit(0)
    for start in find_cuts(groups, shards):
        shard = shard + (F.col("group") >= start).cast("int")
    slices = narrow.count() // SLICE_ROWS + 1
    placed = narrow.withColumn("shard", shard).withColumn("slice", F.pmod(F.xxhash64("doc_id", "group"), F.lit(slices * 4)))
    # Numbers run on from slice to slice, so no task numbers a whole shard.
    totals = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "group"))
    numbered = placed.withColumn("within", within).join(starts, ["shard", "slice"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "group", "shard", (F.col("start") + F.col("within") - 1).cast("long").alias("slot")
    )
