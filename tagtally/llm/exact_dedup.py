"""Exact de-duplication against an index of digests that came up before.

The index is a minimal perfect hash, cut into buckets by digest: every repeated
digest owns one slot, which holds the full digest and the document that stays.
A lookup computes the slot and compares the whole digest there, so an unknown
digest is recognised as such; unknown digests are grouped separately.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import materialise, per_row

# Distinct digests per bucket, on average; a bucket's index is built, and its digests looked up, in one task.
BUCKET_SLOTS = 20_000
# Digests that share one displacement seed, on average.
SEED_LOAD = 4

DIGESTS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary())])
INDEX = "bucket int, seeds binary, digests binary, keep_ids binary, sizes binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of each text in UTF-8 with A-Z lower-cased; null counts as empty."""

    def one(doc_id, text):
        return [(doc_id, hashlib.sha256((text or "").encode().lower()).digest())]

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(per_row(DIGESTS, one), "doc_id long, digest binary")


def _slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Slot of each key (two 64-bit halves of a digest) under its displacement seed."""
    mixed = (keys[:, 0] ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return ((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(20)) % np.uint64(size)


def _seed_of(keys: np.ndarray, count: int) -> np.ndarray:
    return (keys[:, 1] % np.uint64(count)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement seeds and the slot of each distinct 32-byte digest: a bijection onto the slots.

    Groups of digests are placed from the largest to the smallest; each tries
    seeds until all of its digests fall on free slots.
    """
    keys = digests[:, :16].copy().view(np.uint64)
    size, count = len(keys), max(1, len(keys) // SEED_LOAD)
    group = _seed_of(keys, count)
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(count + 1))
    seeds, slots, taken = np.zeros(count, np.uint32), np.zeros(size, np.int64), np.zeros(size, bool)
    tries = np.arange(256, dtype=np.uint64)
    for g in np.argsort(-np.diff(edges), kind="stable"):
        rows = order[edges[g] : edges[g + 1]]
        if not len(rows):
            break
        start = 0
        while True:
            repeated = np.repeat(keys[rows], len(tries), axis=0)
            found = _slots(repeated, np.tile(tries + np.uint64(start), len(rows)), size).reshape(len(rows), -1)
            free = ~taken[found.astype(np.int64)].any(axis=0)
            if len(rows) > 1:
                ordered = np.sort(found, axis=0)
                free &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if free.any():
                best = int(np.argmax(free))
                seeds[g], slots[rows] = start + best, found[:, best]
                taken[slots[rows]] = True
                break
            start += len(tries)
    return seeds, slots


def _build(part: pd.DataFrame) -> pd.DataFrame:
    digests = np.frombuffer(b"".join(part["digest"]), np.uint8).reshape(-1, 32)
    seeds, slots = perfect_hash(digests)
    place = np.argsort(slots)
    return pd.DataFrame({
        "bucket": [part["bucket"].iloc[0]], "seeds": [seeds.tobytes()], "digests": [digests[place].tobytes()],
        "keep_ids": [part["keep_id"].to_numpy(np.int64)[place].tobytes()],
        "sizes": [part["size"].to_numpy(np.int64)[place].tobytes()],
    })


def bucket_count(digests: DataFrame) -> int:
    """How many buckets hold BUCKET_SLOTS distinct digests each, about.

    All distinct digests are looked up, so all count, not only those that repeat.
    """
    return digests.select(F.approx_count_distinct("digest")).first()[0] // BUCKET_SLOTS + 1


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """The index of distinct digests (digest, keep_id, size), one row for each bucket."""
    return history.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_build, INDEX)


def _find(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """For each digest asked for, the stored winner and group size, or nulls for a nonmember."""
    out = asked[["digest"]].assign(keep_id=pd.NA, size=pd.NA).astype({"keep_id": "Int64", "size": "Int64"})
    if len(asked) and len(index):
        row = index.iloc[0]
        seeds = np.frombuffer(row["seeds"], np.uint32)
        stored = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        wanted = np.frombuffer(b"".join(asked["digest"]), np.uint8).reshape(-1, 32)
        keys = wanted[:, :16].copy().view(np.uint64)
        slots = _slots(keys, seeds[_seed_of(keys, len(seeds))].astype(np.uint64), len(stored)).astype(np.int64)
        missing = ~(stored[slots] == wanted).all(axis=1)
        for name, column in (("keep_id", "keep_ids"), ("size", "sizes")):
            out[name] = pd.array(np.frombuffer(row[column], np.int64)[slots], "Int64")
            out.loc[missing, name] = pd.NA
    return out


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """digest, keep_id, size for each distinct digest; nulls where the index lacks it.

    Digests are made distinct first, so a digest of very many documents costs
    one lookup and no bucket grows with its copies.
    """
    asked = digests.select("digest").distinct().withColumn("bucket", _bucket(buckets))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        _find, "digest binary, keep_id long, size long"
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the document with the largest doc_id stays.  A first pass
    gathers the digests that repeat, which are the history to index; texts that
    occur once are nonmembers, each a group of its own.  Null texts equal empty
    ones.  Rows without a doc_id count towards a group but never stay, unless
    the whole group lacks one (keep_id is then null and kept is false).
    """
    digests = materialise(text_digests(docs), "digests")
    repeated = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    history = materialise(repeated.where("size > 1 and keep_id is not null"), "history")
    buckets = bucket_count(digests)
    found = materialise(look_up(digests, build_index(history, buckets), buckets), "found")
    members = digests.join(found.where("keep_id is not null"), "digest")
    nonmembers = digests.join(found.where("keep_id is null").select("digest"), "digest")
    alone = nonmembers.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    rows = members.unionByName(nonmembers.join(alone, "digest"))
    return rows.select(
        "doc_id", "keep_id", F.col("size").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
