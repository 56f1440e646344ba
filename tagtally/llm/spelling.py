"""Spelling variants: words one letter apart, and the form that each word varies from.

All words stand in a trie, kept as a table of edges (node, letter).  A search
state is a word, a position in it, a node and the edits made so far.  A state
without edits is at the node of the word's own beginning.  Where that node has
an edge with another letter, and the next edge fits, one edit follows them; the
rest of the word must then lead to the end of a known word.

Near the top of a trie every node has many edges.  So edits are made only in a
word's second half, once in the trie of the words and once in the trie of the
words spelled backwards.  One of the two finds any neighbour.

The levels are taken in ranges that double in length, so that a run of
thousands of letters needs a few rounds more, not thousands.

Words are many, and their number grows with the corpus.  So every join of them
is a merge of two shuffles, and no list of words passes through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import materialise, rows_out

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 7
MIN_COUNT = 2
# A form is so many times as frequent as the words that vary from it.
FORM_RATIO = 10

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, with A-Z lower-cased, that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                runs.update(LETTERS.findall(text or ""))
            words: Counter[str] = Counter()
            for word, n in runs.items():
                if len(word) >= min_letters:
                    words[word.encode().lower().decode()] += n
            yield rows_out(COUNTS, list(words.items()))

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def both_ways(words: DataFrame) -> DataFrame:
    """Each word as spelled and backwards: backward, spelled, and the position where its second half starts."""
    half = F.floor(F.length("word") / 2).cast("int")
    return words.select(F.inline(F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelled"), half.alias("half")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelled"), (F.length("word") - half).alias("half")),
    )))


def at_levels(spelled: DataFrame, first: int, last: int) -> DataFrame:
    """States without edits at the given levels: position, node, and the word's next three letters, fewer at its end."""
    until = F.least(F.length("spelled"), F.lit(last))
    states = spelled.where(F.length("spelled") >= first).select("*", F.explode(F.sequence(F.lit(first), until)).alias("position"))
    node = F.xxhash64("backward", F.substring("spelled", F.lit(1), F.col("position")))
    return states.select("*", node.alias("node"), F.substring("spelled", F.col("position") + 1, F.lit(3)).alias("ahead"))


def one_edit(states: DataFrame, edges: DataFrame) -> DataFrame:
    """(word, near): what words become by one edit, where the trie has the next two letters of the result.

    edges: node and two letters in a row, fewer where a word ends.
    """
    letter, following, edge, after = (F.substring(c, k, 1) for c, k in (("ahead", 1), ("ahead", 2), ("edges", 1), ("edges", 2)))
    replaced = (edge != "") & (letter != "") & (after == following)
    inserted = (edge != "") & (after == letter)
    deleted = (letter != "") & (F.col("edges") == F.substring("ahead", 2, 2))
    there = states.join(edges.hint("merge"), "node").where((edge != letter) & (replaced | inserted | deleted))
    before = F.substring("spelled", F.lit(1), F.col("position"))
    rest = F.substring("spelled", F.col("position") + 2, F.length("spelled"))
    edited = F.array(
        F.when(replaced, F.concat(before, edge, rest)),
        F.when(inserted, F.concat(before, edge, letter, rest)),
        F.when(deleted, F.concat(before, rest)),
    )
    found = there.select("backward", "spelled", F.explode(F.array_compact(edited)).alias("near"))
    return found.select(*[F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)).alias(w) for c, w in (("spelled", "word"), ("near", "near"))])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs, both ways round, that differ by one inserted, deleted or replaced letter.

    words: written table of distinct words (word).
    """
    spelled = both_ways(words)
    least, longest = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    found = words.select("word", F.col("word").alias("near")).limit(0)
    first = (least or 0) // 2
    while first <= (longest or -1):
        last = max(2 * first - 1, first + 3)
        states = at_levels(spelled, first, last)
        edges = states.select("node", F.substring("ahead", 1, 2).alias("edges")).repartition("node").distinct()
        edited = one_edit(states.where(F.col("position") >= F.col("half")), edges)
        ended = edited.join(words.select(F.col("word").alias("near")).hint("merge"), "near", "left_semi")
        found = found.unionByName(materialise(ended.distinct().select("word", "near"), "near-words"))
        first = last + 1
    return found.distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead in the end.

    A form is more frequent than its word, so no chain comes back.  Each round
    doubles the steps taken.
    """
    steps = materialise(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        more = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialise(steps.join(more.hint("merge"), "root", "left"), "forms")
        steps = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    words: distinct words with their counts (word, n).  n_near counts the words
    one letter away.  The form is the most frequent of them (ties: the least),
    if it is at least ``ratio`` times as frequent as the word, else null.  The
    root is where following the forms ends, the word itself if it has none.
    """
    words = materialise(words, "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")
    )
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = materialise(found.select(
        "word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    ), "variants")
    ends = roots(found.where("form is not null"))
    return found.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def grouped_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' texts.

    Null and empty texts have no words, repeated rows count again, and other
    columns are ignored.
    """
    return spelling_variants(word_counts(docs))
