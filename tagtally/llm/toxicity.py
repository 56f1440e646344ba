"""Severity of toxic language by cumulative-link (ordinal) regression.

A document has sparse features: its distinct words and the first letters of
them, so that inflected forms share a weight.  One weight vector serves all
ordered thresholds: P(grade > k) = sigmoid(w.x - threshold_k).  The result is
the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import materialise, per_row, rows_out

GRADES = 4
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
PREFIXES = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
SCORES = pa.schema([("doc_id", pa.int64()), ("expected_severity", pa.float64()), ("severity", pa.int32()), ("toxic", pa.bool_())])


COUNTS = pa.schema([("feature", pa.string()), ("clean", pa.int64()), ("bad", pa.int64())])
ROWS = pa.schema([("toxic", pa.int32()), ("marked", pa.int32()), ("places", pa.list_(pa.int32()))])


def words_of(text: str | None) -> set[str]:
    """A text's distinct words in lower case."""
    return set(WORD.findall((text or "").lower()))


def features(word: str) -> list[str]:
    """A word's own feature and those of its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the informative features and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, score: float) -> list[float]:
        """P(grade > k) for each threshold k."""
        return [1 / (1 + np.exp(-np.clip(score - t, -30, 30))) for t in self.thresholds]


def feature_counts(texts: DataFrame) -> DataFrame:
    """(feature, clean, bad): in how many clean and toxic documents of (text, toxic) each feature occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                for text, toxic in zip(*(column.to_pylist() for column in batch.slice(start, 500).columns), strict=True):
                    counts[toxic > 0].update({f for word in words_of(text) for f in features(word)})
                yield rows_out(COUNTS, [(f, counts[0][f], counts[1][f]) for f in counts[0] | counts[1]])

    found = texts.select("text", "toxic").mapInArrow(run, "feature string, clean long, bad long")
    return found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))


def typical_features(texts: DataFrame) -> list[str]:
    """Features in which toxic documents clearly differ from clean ones, by a two-sample test."""
    sizes = {row.toxic: row["count"] for row in texts.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    clean_docs, bad_docs = max(1, sizes.get(False, 0)), max(1, sizes.get(True, 0))
    clean, bad = F.col("clean") / clean_docs, F.col("bad") / bad_docs
    pooled = (F.col("clean") + F.col("bad")) / (clean_docs + bad_docs)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / clean_docs + 1 / bad_docs))
    chosen = feature_counts(texts).where((F.col("bad") >= 3) & (bad - clean > 6 * spread) & (bad > 10 * clean))
    return sorted(row.feature for row in chosen.select("feature").collect())


def training_rows(texts: DataFrame, chosen: list[str]) -> pa.Table:
    """toxic, marked (how many words have a chosen feature) and places of the chosen features, for each document."""
    place = {feature: k for k, feature in enumerate(chosen)}

    def one(text, toxic):
        hits = [found for word in words_of(text) if (found := [place[f] for f in features(word) if f in place])]
        return [(int(toxic > 0), len(hits), sorted({k for found in hits for k in found}))]

    return texts.select("text", "toxic").mapInArrow(per_row(ROWS, one, flush=500), "toxic int, marked int, places array<int>").toArrow()


def fit(chosen: list[str], rows: pa.Table, steps: int = 400) -> SeverityModel:
    """Fit weights and thresholds on the training rows.

    The grade of a clean document is 0; toxic documents get grades 1 to 3,
    thirds by how many of their words typify toxic texts.
    """
    if not chosen:
        return SeverityModel({}, (30.0,) * (GRADES - 1))
    label, marked = rows["toxic"].to_numpy().astype(bool), rows["marked"].to_numpy()
    grade = np.where(label, 1 + np.searchsorted(np.quantile(marked[label], [1 / 3, 2 / 3]), marked), 0)
    # The sparse matrix of documents and features, as the places of its ones.
    places = rows["places"].combine_chunks()
    row, column = np.repeat(np.arange(len(label)), places.value_lengths().to_numpy()), places.flatten().to_numpy()
    weights, thresholds = np.zeros(len(chosen)), np.array([1.0, 2.0, 3.0])
    over = grade[:, None] > np.arange(GRADES - 1)
    moments = np.zeros((2, len(chosen) + GRADES - 1))
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(label))[:, None] - thresholds, -30, 30)))
        error = chance - over
        slope = np.concatenate((
            np.bincount(column, error.sum(1)[row], len(chosen)) / len(label) + 1e-4 * weights, -error.mean(0)
        ))
        moments = np.array([0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2])
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights - move[: len(chosen)], np.maximum.accumulate(thresholds - move[len(chosen) :])
    return SeverityModel(dict(zip(chosen, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on a bounded sample of the labelled documents, chosen by a hash of their id.

    Features are counted and chosen by Spark; only the chosen ones' places in
    each sampled document reach the driver, no text does.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = materialise(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")
    chosen = typical_features(texts)
    return fit(chosen, training_rows(texts, chosen))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: doc_id, expected_severity (0 to 3), severity (likeliest grade), toxic.

    A document is toxic when a grade above 0 is likelier than not.  Null and
    empty texts have no features and score as clean.
    """

    def run(batches):
        known: dict[str, tuple] = {}

        def hits(word):
            if word not in known:
                if len(known) > 400_000:
                    known.clear()
                known[word] = tuple(f for f in features(word) if f in model.weights)
            return known[word]

        def one(doc_id, text):
            found = {f for word in words_of(text) for f in hits(word)}
            above = model.above(sum(model.weights[f] for f in found)) if found else [0.0] * (GRADES - 1)
            chances = -np.diff([1.0, *above, 0.0])
            return [(doc_id, float(sum(above)), int(np.argmax(chances)), bool(above[0] > 0.5))]

        yield from per_row(SCORES, one)(batches)

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, expected_severity double, severity int, toxic boolean")
