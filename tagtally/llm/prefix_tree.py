"""The tree of shared conversation openings, with totals for every subtree.

A node is a distinct sequence of first turns; conversations that begin with it
are its members.  A node is named by its least member and its depth, so an
ancestor of a node is found by one join, on the turn that this member has at
the ancestor's depth.

Subtree totals come from a centroid decomposition of the parent edges.  Each
round cuts every large component at its centroid: the total of all that hangs
there is added to the nodes on the path from the centroid to the component's
top, and the parts go on by themselves.  A part weighs at most half of its
component, so the rounds grow with the logarithm of the turns, however long a
conversation is and however many share an opening.  Components small enough for
one task are finished there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import broadcast_if_small, join_by_key, materialise, rows_out

# Turns under a component that one task finishes, and nodes of a pack of such components.
COMPONENT_TURNS = 1_000
PACK_NODES = 5_000

# Three sums identify a sequence of turns.
SUMS = ["s0", "s1", "s2"]
NODE = ["conv_id", "depth"]
TOTALS = ["leaves", "saved"]
NO_ENDS = hashlib.sha256(b"").hexdigest()
ENDS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def turn_sums(position: Column, role: Column, text: Column) -> list[Column]:
    """Three 40-bit parts of a digest of one turn at its position.

    Added up over a conversation's first turns they name the sequence, without
    gathering a long conversation in one row.
    """
    digest = F.sha2(F.concat_ws("\n", position.cast("string"), F.length(role).cast("string"), role, text), 256)
    return [F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 10).cast("long").alias(name) for k, name in enumerate(SUMS)]


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth: conv_id, depth, letters, total (turns in all), and sums of the turns so far.

    Depth 0 stands for the empty opening that all conversations share.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    rows = rows.select("conv_id", "depth", F.length("text").cast("long").alias("letters"),
                       *turn_sums(F.col("depth"), F.col("role"), F.col("text")))
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    known = known.unionByName(rows.select("conv_id")).distinct()
    rows = rows.unionByName(known.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "letters", *SUMS)]))
    so_far, whole = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id")
    return rows.select(
        "conv_id", "depth", "letters", F.max("depth").over(whole).alias("total"),
        *[F.sum(name).over(so_far).alias(name) for name in SUMS],
    )


def ends(places: DataFrame) -> DataFrame:
    """SHA-256 of the members that end at each node: their ids in rising order, joined by commas.

    A digest needs its input in one row after another, so the ids of a node are
    sorted into one partition and read as a stream; no node is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (conv_id, depth):
                    digest.update(b",%d" % member)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(b"%d" % member)
            yield rows_out(ENDS, done)
        if node:
            yield rows_out(ENDS, [(*node, digest.hexdigest())])

    last = places.where("depth = total").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return last.repartition(*NODE).sortWithinPartitions(*NODE, "member").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def finish(pack: pd.DataFrame) -> pd.DataFrame:
    """Subtree totals within each component of a pack, from the deepest nodes upwards."""
    pack = pack.sort_values("depth", ascending=False, ignore_index=True)
    places = pd.Series(pack.index, pd.MultiIndex.from_frame(pack[NODE]))
    above = pd.MultiIndex.from_arrays([pack["parent"].fillna(-1).astype("int64"), pack["depth"] - 1])
    parent = places.reindex(above).fillna(-1).to_numpy(np.int64)
    # The top of a component has its parent elsewhere, or in another component of this pack.
    top = ((pack["conv_id"] == pack["top"]) & (pack["depth"] == pack["top_depth"])).to_numpy()
    parent[top] = -1
    sums = pack[TOTALS].to_numpy()
    levels = np.flatnonzero(np.diff(pack["depth"], prepend=-1))
    for start, end in zip(levels, [*levels[1:], len(pack)], strict=True):
        rows = np.arange(start, end)[parent[start:end] >= 0]
        np.add.at(sums, parent[rows], sums[rows])
    return pack[NODE].assign(**{name: sums[:, k] for k, name in enumerate(TOTALS)})


def subtree_totals(nodes: DataFrame, places: DataFrame, component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """conv_id, depth and the TOTALS of each node summed over its subtree.

    nodes: conv_id, depth, parent, weight (turns of all members from this node
    on, so a subtree's weight is known beforehand) and each node's own TOTALS.
    places: the node that each conversation is at, at each depth (conv_id,
    depth, node, parent).
    """
    root = nodes.where("depth = 0").select("conv_id").first()
    if root is None:
        return nodes.select(*NODE, *TOTALS)
    open_nodes = materialise(nodes.select("*", F.lit(root[0]).alias("top"), F.lit(0).cast("long").alias("top_depth")), "open-nodes")
    added, small = [], []
    part = ["top", "top_depth"]
    while True:
        heads = open_nodes.where("conv_id = top and depth = top_depth").select(*part, F.col("weight").alias("whole"))
        heads = broadcast_if_small(materialise(heads, "components"))
        small.append(open_nodes.join(heads.where(F.col("whole") <= component_turns).select(*part), part, "left_semi"))
        large = heads.where(F.col("whole") > component_turns)
        if large.isEmpty():
            break
        # The deepest node with at least half of the turns; such nodes form one path from the top.
        centroid = open_nodes.join(large, part).where("2 * weight >= whole").groupBy(*part).agg(
            F.max(F.struct("depth", "conv_id", "weight")).alias("c")
        )
        centroid = broadcast_if_small(materialise(
            centroid.select(*part, F.col("c.conv_id").alias("cut"), F.col("c.depth").alias("cut_depth"), F.col("c.weight").alias("cut_weight")),
            "centroids",
        ))
        # A node below the centroid goes to the branch that its member takes there.
        moving = open_nodes.join(centroid, part)
        turn = places.select(F.col("conv_id").alias("m"), F.col("depth").alias("d"), F.col("node").alias("branch"), F.col("parent").alias("branch_of"))
        below = moving.join(turn, (F.col("conv_id") == F.col("m")) & (F.col("d") == F.col("cut_depth") + 1) & (F.col("depth") > F.col("cut_depth")), "left")
        is_below = F.coalesce(F.col("branch_of") == F.col("cut"), F.lit(False))
        is_cut = (F.col("conv_id") == F.col("cut")) & (F.col("depth") == F.col("cut_depth"))
        moved = materialise(below.select(
            *nodes.columns, *part, "cut", "cut_depth", "cut_weight", is_cut.alias("is_cut"), is_below.alias("is_below"), "branch",
        ), "moved")
        # All that hangs at the centroid, itself included, counts for every node from there to the top.
        totals = moved.where("is_below or is_cut").groupBy(*part, "cut", "cut_depth", "cut_weight").agg(*[F.sum(c).alias(c) for c in TOTALS])
        path = totals.where("cut_depth > top_depth").select(
            F.col("cut").alias("m"), F.explode(F.sequence("top_depth", F.col("cut_depth") - 1)).alias("d"), "cut_weight", *TOTALS,
        )
        path = path.join(places.select(F.col("conv_id").alias("m"), F.col("depth").alias("d"), "node"), ["m", "d"])
        path = materialise(path.select(F.col("node").alias("conv_id"), F.col("d").alias("depth"), "cut_weight", *TOTALS), "paths")
        added += [path.select(*NODE, *TOTALS), totals.select(F.col("cut").alias("conv_id"), F.col("cut_depth").alias("depth"), *TOTALS)]
        lighter = broadcast_if_small(path.select(*NODE, F.col("cut_weight").alias("lost")))
        rest = moved.where("not is_cut").join(lighter, NODE, "left")
        open_nodes = materialise(rest.select(
            *[c for c in nodes.columns if c != "weight"], (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
            F.when(F.col("is_below"), F.col("branch")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("is_below"), F.col("cut_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        ), "open-nodes")
    finished = small[0]
    for more in small[1:]:
        finished = finished.unionByName(more)
    packs = nodes.count() // PACK_NODES + 1
    pack = F.pmod(F.xxhash64(*part), F.lit(packs)).alias("pack")
    sums = finished.select(pack, *NODE, "parent", *part, *TOTALS).groupBy("pack").applyInPandas(finish, "conv_id long, depth long, leaves long, saved long")
    for more in added:
        sums = sums.unionByName(more)
    return sums.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in TOTALS])


def prefix_tree(turns: DataFrame, conversations: DataFrame, component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    turns: conv_id, turn, role, text.  conversations: conv_id of all
    conversations, so that those without turns count too.  Turns are ordered by
    turn, null first, then by role and text; repeated rows are turns of their
    own; a null role or text is empty; rows without a conv_id are left out, and
    other columns are ignored.

    Returns conv_id (least member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (letters that need not be stored again when members share
    their openings, over the subtree) and ends_sha256 (digest of the members
    that end here).
    """
    rows = materialise(sequences(turns, conversations), "sequences")
    key = ["depth", *SUMS]
    names = rows.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("letters").alias("letters"),
        F.sum(F.col("total") - F.col("depth") + 1).alias("weight"),
    )
    names = materialise(names, "openings")
    before = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    places = join_by_key(rows, names.select(*key, "node", "n_convs"), key, "n_convs").select("conv_id", "depth", "total", "node")
    places = materialise(places.select("*", before.alias("parent")), "places")
    nodes = names.select(F.col("node").alias("conv_id"), "depth", "n_convs", "letters", "weight")
    nodes = nodes.join(places.select(*NODE, "parent"), NODE)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, NODE, "left").select("*", F.coalesce("n_children", F.lit(0)).cast("long").alias("children"))
    nodes = materialise(nodes.select(
        *NODE, "parent", "n_convs", "children", "weight",
        F.when(F.col("children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("letters")).alias("saved"),
    ), "nodes")
    totals = subtree_totals(nodes.select(*NODE, "parent", "weight", *TOTALS), places, component_turns)
    totals = totals.withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"})
    return nodes.drop("leaves", "saved", "weight").join(totals, NODE).join(ends(places), NODE, "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.col("children").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
