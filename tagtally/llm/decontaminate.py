"""Search a corpus for passages of a benchmark.

Every item has a SimHash of its words.  Windows of an item's length over a
document get the same fingerprint, and a multi-index over the fingerprints'
bytes finds every item within a Hamming radius.  The exact similarity of window
and item then decides: the weighted share of their words that lie in common
five-word shingles, so that a changed word costs itself and not all shingles
around it.  Only windows that line up with some shingle of an item are looked
at, because others have nothing in common.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import per_row, shingles, word_hashes

WIDTH = 5
SIMILARITY = 0.8
# Eight bytes and a radius of 23 bits: some byte differs in two bits at most.
RADIUS = 23
NEAR_BITS = 2
# Benchmark items are searched in blocks of at most this many.
BLOCK_ITEMS = 20_000

# Everything but ASCII letters, digits and the bytes of other scripts separates words.
GAPS = np.array([value < 128 and not chr(value).isalnum() for value in range(256)])
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())])
BIT_COUNTS = np.array([bin(value).count("1") for value in range(256)], np.uint8)


def words_and_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's lower-cased words, without punctuation, and of their shingles."""
    words = word_hashes((text or "").lower().encode(), GAPS)
    return words, shingles(words, WIDTH) if len(words) >= WIDTH else np.zeros(0, np.uint64)


def fingerprint(words: np.ndarray) -> np.ndarray:
    """The SimHash of some words as eight bytes."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0) > len(words))


def over_words(values: np.ndarray) -> np.ndarray:
    """For each word, the largest value among the shingles that hold it."""
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, WIDTH - 1), WIDTH).max(axis=1)


@dataclass
class Index:
    """Items of one block: their shingles, weights and fingerprints."""

    ids: list[int] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)
    weights: dict[int, float] = field(default_factory=dict)
    places: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    maybe: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, bool))
    codes: np.ndarray = field(default_factory=lambda: np.zeros((0, 8), np.uint8))
    near: np.ndarray = field(default_factory=lambda: np.zeros((8, 256, 0), bool))

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Index:
        index, codes = cls(), []
        for item_id, text in rows:
            words, found = words_and_shingles(text)
            if len(found):
                index.ids.append(item_id)
                index.items.append(found)
                codes.append(fingerprint(words))
        uses = Counter(value for item in index.items for value in set(item.tolist()))
        # A shingle of many items, such as a question's standard opening, says less.
        index.weights = {value: 1 / (1 + np.log(n)) for value, n in uses.items()}
        for k, item in enumerate(index.items):
            for offset, value in enumerate(item.tolist()):
                index.places.setdefault(value, []).append((k, offset))
            # First bits of all shingles, so that nearly all of a corpus is passed over at once.
            index.maybe[item >> np.uint64(44)] = True
        if index.items:
            index.codes = np.array(codes)
            values = np.arange(256, dtype=np.uint8)
            index.near = np.array([BIT_COUNTS[values[:, None] ^ index.codes[None, :, b]] <= NEAR_BITS for b in range(8)])
        return index

    def weight(self, values: np.ndarray) -> np.ndarray:
        return np.array([self.weights.get(value, 1.0) for value in values.tolist()])

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weighted share of the words of both that lie in shingles of both."""
        common = total = 0.0
        for one, other in ((window, item), (item, window)):
            weight = over_words(self.weight(one))
            common += weight[over_words(np.isin(one, other))].sum()
            total += weight.sum()
        return float(common / total)

    def search(self, text: str | None) -> list[tuple[int, int, float]]:
        """The best window for each item found in a text: (item_id, first word, similarity)."""
        words, found = words_and_shingles(text)
        at = np.flatnonzero(self.maybe[found >> np.uint64(44)]) if len(found) else []
        at = [p for p in at if int(found[p]) in self.places]
        windows = {
            (max(0, int(p) - offset), len(self.items[k])) for p in at for k, offset in self.places[int(found[p])]
        }
        best: dict[int, tuple[float, int]] = {}
        for start, length in windows:
            window = found[start : start + length]
            code = fingerprint(words[start : start + length + WIDTH - 1])
            near = np.flatnonzero(self.near[np.arange(8), code].any(axis=0))
            near = near[BIT_COUNTS[self.codes[near] ^ code].sum(axis=1) <= RADIUS]
            for k in near.tolist():
                alike = self.similarity(window, self.items[k])
                if alike >= SIMILARITY:
                    best[self.ids[k]] = max(best.get(self.ids[k], (0.0, 0)), (alike, -start))
        return [(item, -start, alike) for item, (alike, start) in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    doc_id, item_id, first_word (position of the window) and similarity.
    Case, ASCII punctuation and white space do not matter, nor do a few changed words.  Items of under five words
    are not searched, as ordinary prose holds them too.  Null texts hold nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = items.count() // BLOCK_ITEMS + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = texts.sparkSession.sparkContext.broadcast(Index.of([tuple(row) for row in rows]))

        def run(batches):
            def one(doc_id, text):
                return [(doc_id, *hit) for hit in index.value.search(text)]

            yield from per_row(FOUND, one)(batches)

        return texts.mapInArrow(run, "doc_id long, item_id long, first_word long, similarity double")

    return reduce(DataFrame.unionByName, map(search, range(blocks)))
