"""Near duplicates by SimHash: all fingerprints joined with themselves over binary tries.

A document's fingerprint sums up its word shingles in 64 bits.  Documents link
when their fingerprints differ in at most ``BUDGET`` bits.  The search walks
pairs of trie nodes from the top, adds up the bits in which their paths differ,
and gives a pair up once it has used more than its error budget.

Near the root of a single trie nearly all pairs of nodes are within budget.  So
the fingerprint is read as a ring of five blocks, with one trie for each block
to start from.  For any two fingerprints within budget, one start exists from
which every run of k blocks differs in at most ``BUDGET * k / 5`` bits, so the
first block must agree and the budget grows only block by block.

A node pair with many fingerprints is split into the pairs of their children by
Spark, level by level, until each is small.  Small ones are finished together
in bounded packs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import broadcast_if_small, join_by_key, materialise, per_row
from tagtally.llm.linking import components

# Bits in which linked fingerprints may differ.
BUDGET = 4
# Where the five blocks of 12 or 13 bits start.
STARTS = (0, 13, 26, 39, 52)
TOP_BITS = 12
STEP_BITS = 4
# Fingerprints of a node pair that one task finishes, and rows of a pack of such pairs.
NODE_ROWS = 500
PACK_ROWS = 20_000

NODE = ["rotation", "left", "right"]
PRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    A bit is set when over half of the shingles' hashes have it.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[width - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 100_000):
        part = np.array(hashes[k : k + 100_000], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def allowed(bits: int) -> int:
    """Differing bits that a pair may have used after so many bits of its tries."""
    return min(BUDGET, bits // 13)


def grouped(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the least item it is joined to over the links (a, b)."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def stars(values: np.ndarray, starts: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Join fingerprints near a common one, so that groups of copies are not compared pair by pair.

    In each round, the first fingerprint of a node pair that has no group yet
    takes all others within budget.  Returns the group of each fingerprint.
    """
    places = np.arange(len(values))
    node = np.repeat(np.arange(len(starts)), np.diff([*starts, len(values)]))
    group = np.full(len(values), -1)
    for _ in range(rounds):
        first = np.minimum.reduceat(np.where(group < 0, places, len(values)), starts)
        hub = first[node]
        free = np.flatnonzero((group < 0) & (hub < len(values)))
        near = free[np.bitwise_count(values[free] ^ values[hub[free]]) <= BUDGET]
        if not len(near):
            break
        group[near] = hub[near]
    return np.where(group < 0, places, group)


def walk(values: np.ndarray, group: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of different groups, found by walking pairs of trie nodes.

    values: fingerprints, sorted within each node.  pairs: rows (a, end of a,
    b, end of b) of the ranges to compare; a node may be paired with itself.
    """
    changes = np.concatenate(([0], np.cumsum(group[1:] != group[:-1])))
    found_a, found_b = [], []
    used = np.zeros(len(pairs), np.int64)
    for level in range(65):
        a, a_end, b, b_end = pairs.T
        # One group on both sides: nothing to learn from this pair.
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (group[a] == group[b])
        single = (a_end - a == 1) & (b_end - b == 1)
        last = single & ~joined
        near = np.bitwise_count(values[a[last]] ^ values[b[last]]) <= BUDGET
        found_a.append(a[last][near])
        found_b.append(b[last][near])
        open_pairs = ~joined & ~single
        pairs, used = pairs[open_pairs], used[open_pairs]
        if level == 64 or not len(pairs):
            break
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(63 - level)) & np.uint64(1)).astype(np.int64)))
        a, a_end, b, b_end = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        children = np.concatenate([
            np.stack(ranges, 1) for ranges in (
                (a, a_mid, b, b_mid), (a_mid, a_end, b_mid, b_end), (a, a_mid, b_mid, b_end), (a_mid, a_end, b, b_mid)
            )
        ])
        cost = np.concatenate((used, used, used + 1, used + 1))
        # The two mixed pairs of a node with itself are the same.
        twice = np.concatenate((np.zeros(3 * len(pairs), bool), a == b))
        kept = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (cost <= allowed(level + 1)) & ~twice
        pairs, used = children[kept], cost[kept]
    return np.concatenate(found_a), np.concatenate(found_b)


def links_of_pack(pack: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all similar fingerprints of the node pairs in a pack."""
    pack = pack.assign(value=pack["value"].to_numpy().view(np.uint64)).sort_values([*NODE, "side", "value"])
    values, ids = pack["value"].to_numpy(), pack["id"].to_numpy()
    keys = pack[[*NODE, "side"]].to_numpy()
    new_range = np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))
    new_node = np.concatenate(([True], (keys[1:, :3] != keys[:-1, :3]).any(1)))
    starts = np.flatnonzero(new_range)
    ends, side = np.append(starts[1:], len(values)), keys[starts, 3]
    own = np.flatnonzero(side == 0)
    # A left range and the right range of the same pair follow each other.
    left = np.flatnonzero((side[:-1] == 1) & (side[1:] == 2) & ~new_node[starts[1:]])
    first, second = np.concatenate((own, left)), np.concatenate((own, left + 1))
    group = stars(values, np.flatnonzero(new_node))
    a, b = walk(values, group, np.stack((starts[first], ends[first], starts[second], ends[second]), 1))
    places = np.arange(len(values))
    root = grouped(len(values), np.concatenate((places, a)), np.concatenate((group, b)))
    linked = root != places
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def rotated(value: Column, start: int) -> Column:
    """The 64 bits read from ``start`` on, around the end."""
    return F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, 64 - start)) if start else value


def split_nodes(rows: DataFrame, bits: int) -> DataFrame:
    """The rows of node pairs at a depth of ``bits``, dealt to the pairs of their children within budget."""
    low = F.shiftrightunsigned("value", 64 - bits - STEP_BITS).bitwiseAND(F.lit(2**STEP_BITS - 1))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(2**STEP_BITS - 1).cast("long")))
    rows = rows.select("*", low.alias("low"), other.alias("other"))
    used = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("other")))
    rows = rows.where(used <= allowed(bits + STEP_BITS))
    is_left = (F.col("side") == 1) | ((F.col("side") == 0) & (F.col("low") <= F.col("other")))
    side = (
        F.when(F.col("side") > 0, F.col("side")).when(F.col("low") == F.col("other"), 0)
        .when(F.col("low") < F.col("other"), 1).otherwise(2)
    )
    return rows.select(
        "rotation",
        F.shiftleft("left", STEP_BITS).bitwiseOR(F.when(is_left, F.col("low")).otherwise(F.col("other"))).alias("left"),
        F.shiftleft("right", STEP_BITS).bitwiseOR(F.when(is_left, F.col("other")).otherwise(F.col("low"))).alias("right"),
        side.cast("int").alias("side"), "value", "id",
    )


def similar_prints(prints: DataFrame, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within budget of each other.

    prints: written table of distinct fingerprints (fingerprint, id).  Similar
    fingerprints end in one connected group; not every pair is a link.
    """
    turns = F.array(*[
        F.struct(F.lit(k).alias("rotation"), rotated(F.col("fingerprint"), start).alias("value"))
        for k, start in enumerate(STARTS)
    ])
    top = F.shiftrightunsigned("value", 64 - TOP_BITS)
    waiting = prints.select("id", F.inline(turns)).select(
        "rotation", top.alias("left"), top.alias("right"), F.lit(0).alias("side"), "value", "id"
    )
    found = None
    for bits in range(TOP_BITS, 65, STEP_BITS):
        sizes = waiting.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("side").alias("x"), F.max("side").alias("y"))
        # A node pair without one of its sides has nothing to compare.
        sizes = materialise(sizes.where("n > 1 and (x = 0 or x < y)"), "node-sizes")
        crowded = sizes.where(F.col("n") > node_rows)
        small = waiting.join(broadcast_if_small(sizes.where(F.col("n") <= node_rows).select(*NODE)), NODE, "left_semi")
        packs = (sizes.where(F.col("n") <= node_rows).agg(F.sum("n")).first()[0] or 0) // PACK_ROWS + 1
        pack = F.pmod(F.xxhash64(*NODE), F.lit(packs)).alias("pack")
        links = small.select(pack, *NODE, "side", "value", "id").groupBy("pack").applyInPandas(links_of_pack, "a long, b long")
        links = materialise(links, "print-links")
        found = links if found is None else found.unionByName(links)
        if crowded.isEmpty():
            return found
        rest = waiting.join(broadcast_if_small(crowded.select(*NODE)), NODE, "left_semi")
        waiting = materialise(split_nodes(rest, bits), "node-pairs")
    return found


def links_of_repeated_ids(prints: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links (a, b) between the fingerprints that rows of one doc_id have."""
    several = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    several = materialise(several.select("doc_id"), "repeated-ids")
    held = prints.join(broadcast_if_small(several), "doc_id", "left_semi").join(distinct.select("fingerprint", "id"), "fingerprint")
    return held.select(F.col("doc_id").alias("a"), F.col("id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the least doc_id reachable over links, the document itself
    included.  Null, empty and blank texts have fingerprint zero and link like
    any other.  Words are cut at ASCII white space after lower-casing A-Z.
    Repeated rows are each returned; rows of one doc_id with different texts
    join the groups of these texts.  Rows without a doc_id link with nothing
    and have a null component_id.  Other columns are ignored.
    """

    def one(doc_id, text):
        return [(doc_id, fingerprint(text, width))]

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = materialise(ids.mapInArrow(per_row(PRINTS, one, flush=500), "doc_id long, fingerprint long"), "fingerprints")
    named = prints.where("doc_id is not null")
    distinct = named.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    distinct = materialise(distinct, "distinct-prints")
    links = similar_prints(distinct.select("fingerprint", "id")).unionByName(links_of_repeated_ids(named, distinct))
    groups = components(links)
    named_groups = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"), "n")
    found = join_by_key(named, materialise(named_groups, "print-groups"), ["fingerprint"], "n")
    alone = prints.where("doc_id is null").select("fingerprint", "doc_id", F.lit(None).cast("long").alias("component"))
    return found.drop("n").unionByName(alone).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"),
    )
