"""Sampled, reproducible segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice.  Forward filtering sums the
weights of all paths to each position; backward sampling then draws a path from
the end, each with the probability of its weight.  The random numbers depend on
the row's key and the place in the text alone, so a row is always cut the same
way, whichever task handles it.  Decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtally.llm.common import mixed

MODEL = "piece_bpe_32k.model"
# Pieces never span a line break, and words are cut at 64 letters.
UNIT = re.compile(r" {0,8}[^ \n]{1,64}| {1,64}|\n")
# Documents that are sampled together; their lattices take about a megabyte each while they are drawn.
BATCH = 64

ENCODED = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("piece_ids", pa.list_(pa.int32())), ("restored", pa.bool_())])


class Vocabulary:
    """Pieces with their ids and weights, and the ids of the 256 single bytes.

    The model ranks its pieces but has no probabilities, so a piece weighs as
    in Zipf's law by its rank.  Weights are scaled by a constant for each
    letter, which changes no path's probability and keeps sums in range.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.bytes, self.spelled, known = [0] * 256, {}, []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
                self.spelled[k] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(k) or model.is_unknown(k)):
                plain = piece.replace("▁", " ")
                known.append((plain, k, 100.0 ** len(plain) / (11 * (10 - model.get_score(k)))))
                self.spelled[k] = plain.encode()
        self.longest = max(len(plain) for plain, _, _ in known)
        # Beginnings of pieces are listed too, without an id, so a search can stop early.
        whole = {plain for plain, _, _ in known}
        known += [(start, -1, 0.0) for start in {plain[:n] for plain in whole for n in range(1, len(plain))} - whole]
        hashes = np.array([self.hash_of(plain) for plain, _, _ in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.ids = np.append(np.array([k for _, k, _ in known])[order], -1)
        self.weights = np.array([weight for _, _, weight in known])[order]
        self.ascii = np.array(self.bytes[:128])
        # First place in the sorted hashes for each value of their leading bits.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.probes = int(np.bincount(self.hashes >> np.uint64(46)).max())

    @staticmethod
    def hash_of(piece: str) -> int:
        found = np.zeros(1, np.uint64)
        for letter in piece:
            found = mixed(found + np.uint64(ord(letter)))
        return int(found[0])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of the piece, or beginning of pieces, with each hash, or -1."""
        place = self.first[hashes >> np.uint64(46)]
        for _ in range(self.probes):
            place += self.hashes[place] < hashes
        return np.where(self.hashes[place] == hashes, place, -1)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of pieces, without the space that encoding puts first."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode()[1:]


@dataclass(frozen=True)
class Lattices:
    """The lattices of many units of text; a node is a position behind a letter.

    The choices that end at node n have keys from n to n + 1, spaced by the
    share of the paths through them, so one sorted search draws a choice for
    many nodes at once.  before is the node where a choice starts, -1 at the
    beginning of its unit.  ends has each unit's last node.
    """

    keys: np.ndarray
    pieces: np.ndarray
    before: np.ndarray
    ends: np.ndarray


def filter_forward(units: list[str], vocabulary: Vocabulary) -> Lattices:
    """Sum the path weights up to every position of every unit."""
    letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(unit) for unit in units])
    ends = np.cumsum(lengths) - 1
    offset = np.arange(len(letters)) - np.repeat(ends + 1 - lengths, lengths)
    left = np.repeat(lengths, lengths) - offset
    starts, hashes, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
    for length in range(1, min(vocabulary.longest, int(lengths.max())) + 1):
        open_ = left[starts] >= length
        starts = starts[open_]
        hashes = mixed(hashes[open_] + letters[starts + length - 1])
        place = vocabulary.find(hashes)
        known = vocabulary.ids[place] >= 0
        found.append((starts[known], starts[known] + length - 1, vocabulary.ids[place[known]], vocabulary.weights[place[known]]))
        if length == 1:
            # A letter without a piece is written in bytes; -1 - its code stands for several.
            alone = starts[~known]
            code = letters[alone].astype(np.int64)
            piece = np.where(code < 128, vocabulary.ascii[np.minimum(code, 127)], -1 - code)
            found.append((alone, alone, piece, np.ones(len(alone))))
        starts, hashes = starts[place >= 0], hashes[place >= 0]
    start, end, piece, weight = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(offset[end], kind="stable")
    cuts = np.searchsorted(offset[end][order], np.arange(int(lengths.max()) + 1))
    sums, share = np.zeros(len(letters)), np.zeros(len(end))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        rows = order[low:high]
        share[rows] = weight[rows] * np.where(offset[start[rows]] > 0, sums[start[rows] - 1], 1.0)
        np.add.at(sums, end[rows], share[rows])
    order = np.argsort(end, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    upto = np.cumsum(share[order] / sums[end])
    last = np.append(end[1:] != end[:-1], True)
    upto[last] = end[last] + 1
    return Lattices(upto, piece, np.where(offset[start] > 0, start - 1, -1), ends)


def sample(texts: list[list[str]], seeds: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """One sampled segmentation for each text, given its units and seed."""
    numbers: dict[str, int] = {}
    unit = np.array([numbers.setdefault(unit, len(numbers)) for found in texts for unit in found], np.int64)
    lattices = filter_forward(list(numbers), vocabulary)
    lengths = np.array([len(found) for found in texts])
    place = np.arange(len(unit)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    seed = mixed(np.repeat(seeds, lengths) + mixed(place.astype(np.uint64)))
    node, alive, steps = lattices.ends[unit], np.arange(len(unit)), []
    while len(alive):
        seed = mixed(seed + np.uint64(1))
        draw = (seed >> np.uint64(11)).astype(np.float64) / 2.0**53
        choice = np.searchsorted(lattices.keys, node + draw, side="right")
        steps.append((alive, lattices.pieces[choice]))
        node = lattices.before[choice]
        going = node >= 0
        alive, node, seed = alive[going], node[going], seed[going]
    # Pieces were drawn from each unit's end; put them in reading order.
    count = np.zeros(len(unit), np.int64)
    for where, _ in steps:
        count[where] += 1
    ends = np.cumsum(count)
    found = np.zeros(int(ends[-1]), np.int64)
    for k, (where, piece) in enumerate(steps):
        found[ends[where] - 1 - k] = piece
    return np.split(found, ends[np.cumsum(lengths)[:-1] - 1])


def _with_bytes(found: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    if (found >= 0).all():
        return found
    spelled = ([k] if k >= 0 else [vocabulary.bytes[b] for b in chr(-1 - k).encode()] for k in found.tolist())
    return np.array([k for ids in spelled for k in ids], np.int64)


def encode(docs: DataFrame, model_file: str | None = None, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, n_pieces, piece_ids, restored.

    restored tells that decoding the pieces gave the text again.  A null text
    has null pieces; an empty one is a single space piece.  Rows without a
    doc_id share one key.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))

    def run(batches):
        words = vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                ids, texts = (column.to_pylist() for column in part.columns)
                keys = mixed(np.array([k or 0 for k in ids], np.int64).view(np.uint64) + np.uint64(seed))
                found = sample([UNIT.findall(" " + (text or "")) for text in texts], keys, words)
                rows = [None if t is None else _with_bytes(f, words) for t, f in zip(texts, found, strict=True)]
                restored = [r is None or words.decode(r.tolist()) == t for t, r in zip(texts, rows, strict=True)]
                sizes = [None if r is None else len(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array([None if r is None else r.astype(np.int32) for r in rows], pa.list_(pa.int32())),
                     pa.array(restored, pa.bool_())], schema=ENCODED,
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")
