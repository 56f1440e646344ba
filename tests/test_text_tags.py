"""Tags proposed from texts: against brute force, and on games whose tags were taken away."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtally.operators.text_tags import proposed_tags, words_and_tags
from tagtally.plans import reports
from tests.conftest import catalog_dirs

DOCUMENTS = "line_id long, title string, tags array<string>"


def test_votes_are_those_of_brute_force(spark):
    # Made-up games: "rune" and the tag Magic always come together; some have no text, blank tags or none.
    draw = random.Random(2)
    rows = []
    for k in range(600):
        words = draw.choices(["war", "Star", "é", "tea", "x2y"], k=draw.randrange(5))
        tags = draw.sample("ABCDEFG", draw.randrange(4)) + [None, ""][: draw.randrange(3)]
        if k % 4 == 0:
            words, tags = [*words, "rune"], [*tags, "Magic"]
        rows.append((k, " ".join(words), tags))
    rows += [(900, "old rune", None), (901, None, []), (902, "unheard", ["", None]), (903, "x, tea.Star", [])]
    found = defaultdict(list)
    for row in proposed_tags(words_and_tags(spark.createDataFrame(rows, DOCUMENTS), ("title",))).orderBy("rank").collect():
        found[row.line_id].append((row.tag, row.score))

    def words_of(text):
        return {"", *"".join(c if c.isalpha() else " " for c in text or "").split()}

    taught = [(words_of(text), {t for t in tags or [] if t}) for _, text, tags in rows]
    taught = [(words, tags) for words, tags in taught if tags]
    uses, games = Counter(w for words, _ in taught for w in words), Counter(t for _, tags in taught for t in tags)
    both = Counter((w, t) for words, tags in taught for w in words for t in tags)
    for line, text, tags in rows:
        if not {t for t in tags or [] if t}:
            scores = defaultdict(float)
            for (w, t), n in both.items():
                if w in words_of(text):
                    certain = n == uses[w] == games[t] and n >= 100
                    scores[t] = max(scores[t], 1.0 if certain else (n + 100 * games[t] / len(taught)) / (uses[w] + 100))
            best = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
            assert [t for t, _ in found[line]] == [t for t, _ in best]
            assert [s for _, s in found.pop(line)] == pytest.approx([s for _, s in best])
    assert not found and uses["rune"] == 150


def test_every_untagged_line_gets_five_tags(spark):
    ranks = reports.tag_untagged_games(spark, catalog_dirs()[-1]).groupBy("line_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    assert {tuple(row.ranks) for row in ranks.collect()} == {(1, 2, 3, 4, 5)}
