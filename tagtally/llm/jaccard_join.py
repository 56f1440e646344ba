"""Exact similarity join of documents on their word shingles.

A document's set holds its distinct shingles of ``WIDTH`` words.  Two documents
link when their sets' Jaccard similarity reaches a threshold.  The search
partitions the universe of shingles by hash into segments.  Similar sets
differ in a bounded number of shingles, so with one segment more than that
bound, at least one segment is the same in both sets (pigeonhole).  Spare
segments raise the number that must agree, so each document may leave its most
frequent segments out, such as those of a passage that very many documents
quote.  Documents that share no indexed segment are never compared.  Those that
do are compared by a parity sketch first, which rules out most pairs that only
share a passage, and are then verified on their full texts.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import broadcast_if_small, materialise, mixed, per_row, shingles, word_hashes
from tagtally.llm.linking import connect

# Share of shingles that two unrelated documents are taken to have in common
# when the cost of an allocation is estimated.  It changes costs, not results.
UNRELATED_SHARE = 0.01

# Longs in a parity sketch.
SKETCH_WORDS = 8

PART = pa.struct([("band", pa.int32()), ("spare", pa.int32()), ("blocks", pa.list_(pa.int64()))])
SETS = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
    ("parity", pa.list_(pa.int64())), ("parts", pa.list_(PART)),
])
SETS_DDL = (
    "doc_id long, n_shingles long, set_key binary, parity array<long>, parts array<struct<band: int, spare: int, blocks: array<long>>>"
)


@dataclass(frozen=True)
class Similarity:
    """Shingle width and the least Jaccard similarity, in percent."""

    width: int = 4
    percent: int = 85


@dataclass(frozen=True)
class Allocation:
    """How the sets of one size band are cut and indexed.

    segments: parts of the universe.  spare: how many of its most frequent
    entries a set may leave out.  deletions: also index each part without one
    shingle.
    """

    segments: int
    spare: int
    deletions: bool


@cache
def size_bands(percent: int) -> list[int]:
    """Lower bounds of set sizes such that a set links only within its band and the next."""
    bounds = [1]
    while bounds[-1] < 10**12:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


@cache
def allocate(size: int, percent: int, documents: int) -> Allocation | None:
    """The cheapest exact allocation for pairs whose smaller set has up to ``size`` shingles.

    Such a pair differs in at most ``size * (100 - percent) / percent`` shingles.
    With one segment more than that, and ``spare`` further ones, ``spare + 1``
    segments agree.  Both sets see the same frequency for a segment that they
    share, so when each leaves out its ``spare`` most frequent ones, the rarest
    shared segment stays in both.  Where one missing shingle is tolerated, half
    the segments do, at one entry for each shingle.  None: only equal sets link.
    """
    differ = size * (100 - percent) // percent
    if differ < 1:
        return None

    def cost(plan: Allocation) -> float:
        held = size / plan.segments
        entries = size + plan.segments if plan.deletions else plan.segments
        return entries * (1 + documents * UNRELATED_SHARE ** (held - plan.deletions))

    spare = (differ + 3) // 3
    plans = [Allocation(differ + 1 + spare, spare, False), Allocation(differ // 2 + 1, 0, True)]
    return min(plans, key=cost)


def segment_signatures(found: np.ndarray, band: int, plan: Allocation) -> np.ndarray:
    """Index entries of one set (sorted, distinct shingle hashes) within one band."""
    edges = np.arange(plan.segments + 1, dtype=np.float64) * (2.0**64 / plan.segments)
    at = np.searchsorted(found, edges[1:-1].astype(np.uint64))
    at = np.concatenate(([0], at, [len(found)]))
    scrambled = mixed(found)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scrambled, dtype=np.uint64)))
    names = mixed(np.arange(plan.segments, dtype=np.uint64) + np.uint64(band << 32))
    whole = sums[at[1:]] - sums[at[:-1]] + names
    if plan.deletions:
        whole = np.concatenate((whole, np.repeat(whole, np.diff(at)) - scrambled))
    return whole.view(np.int64)


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of shingles falls on it.

    Two sketches differ in no more bits than their sets have shingles that the
    other lacks, since shingles of both sets cancel out.
    """
    places = (found % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * SKETCH_WORDS) & 1).view(np.int64)


def may_be_similar(rule: Similarity):
    """A condition on two sketches (n_shingles, parity) that similar sets always meet."""

    def compatible(left: Column, right: Column) -> Column:
        differ = sum(F.bit_count(left["parity"][k].bitwiseXOR(right["parity"][k])) for k in range(SKETCH_WORDS))
        shingles_of_both = left["n_shingles"] + right["n_shingles"]
        return differ * (100 + rule.percent) <= shingles_of_both * (100 - rule.percent)

    return compatible


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    return np.unique(shingles(word_hashes((text or "").encode().lower()), width))


def document_sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """doc_id, set size, a 128-bit key of the set, and its index entries.

    Within a task only the first of equal sets carries entries; the others
    share its key.
    """
    documents = docs.count()

    def run(batches):
        seen = set()

        def one(doc_id, text):
            found = shingle_set(text, rule.width)
            key = xxhash.xxh3_128_digest(found.tobytes())
            parts = []
            if len(found) and key not in seen and doc_id is not None:
                seen.add(key)
                bounds = size_bands(rule.percent)
                band = bisect_right(bounds, len(found)) - 1
                # As the larger set of a pair it is looked for in the band below, else in its own.
                for smaller in (band - 1, band):
                    if smaller >= 0 and (plan := allocate(bounds[smaller + 1] - 1, rule.percent, documents)):
                        blocks = segment_signatures(found, smaller, plan)
                        parts.append({"band": smaller, "spare": plan.spare, "blocks": blocks})
            return [(doc_id, len(found), key, parity_sketch(found), parts)]

        yield from per_row(SETS, one, flush=500)(batches)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SETS_DDL)


def verified(docs: DataFrame, rule: Similarity):
    """A function that keeps the pairs (a, b) of documents whose full sets are similar."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def run(batches):
        # In a group of near copies the same texts come up in many pairs.
        known, held = {}, 0

        def members(text):
            nonlocal held
            if text not in known:
                if held > 20_000_000:
                    known.clear()
                    held = 0
                held += len(text)
                known[text] = shingle_set(text, rule.width)
            return known[text]

        def one(a, b, text_a, text_b):
            first, second = members(text_a or ""), members(text_b or "")
            both = len(np.intersect1d(first, second, assume_unique=True))
            union = len(first) + len(second) - both
            return [(a, b)] if union and 100 * both >= rule.percent * union else []

        yield from per_row(pa.schema([("a", pa.int64()), ("b", pa.int64())]), one, flush=500)(batches)

    def keep(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        wanted = texts.join(broadcast_if_small(materialise(ids, "compared")), "doc_id", "left_semi")
        joined = pairs.join(wanted.toDF("b", "text_b"), "b").join(wanted.toDF("a", "text_a"), "a")
        return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct()

    return keep


def similar_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    component_id is the least doc_id reachable over links, the document itself
    included.  Words are cut at ASCII white space after lower-casing A-Z; a
    text of fewer words than a shingle is one shingle; null, empty and blank
    texts have size 0 and no links.  Rows without a doc_id take no part in
    links and have a null component_id.  Repeated rows are each returned.
    """
    sets = materialise(document_sets(docs.select("doc_id", "text"), rule), "sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = materialise(
        filled.select("set_key", "doc_id").join(first.where("first_id < last_id"), "set_key")
        .where("doc_id <> first_id").select("doc_id", "first_id").distinct(), "copies",
    )
    entries = sets.select(F.col("doc_id").alias("id"), F.inline("parts"))
    entries = entries.select("id", "band", "spare", F.explode("blocks").alias("block"))
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("block"))).where("n > 1")
    shared = (
        shared.join(broadcast_if_small(copies).toDF("id", "first_id"), "id", "left")
        .select(F.coalesce("first_id", "id").alias("id"), "band", "spare", "block", "n").distinct()
    )
    frequent = F.row_number().over(Window.partitionBy("id", "band").orderBy(F.desc("n"), "block"))
    members = shared.withColumn("rank", frequent).where("rank > spare").select("block", "id", F.lit(0).alias("code"))
    sketches = filled.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "parity").alias("sketch")).distinct()
    groups = connect(
        materialise(members, "blocks"), verified(docs, rule), sketches=sketches, compatible=may_be_similar(rule)
    )
    # A document of several rows with different texts belongs to the groups of all its texts.
    named = copies.toDF("doc_id", "first_id").join(groups.toDF("first_id", "component_id"), "first_id", "left")
    named = named.select("doc_id", F.coalesce("component_id", "first_id").alias("component_id"))
    named = named.unionByName(groups.toDF("doc_id", "component_id")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
