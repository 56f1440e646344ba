"""Frequent tag sets against counting every combination."""

from collections import Counter
from itertools import combinations
from math import prod

import pytest

from tagtally.operators.tag_sets import frequent_sets
from tests.fixtures import golden_games


@pytest.mark.parametrize("one_in", [2, 4, 7])
def test_sets_are_those_of_brute_force(spark, one_in):
    # Made-up games: repeated rows, null and blank tags, an older version, and games without tags.
    tags = [["a", "b", "c"], ["a", "b"], ["b", "a", "a", None, ""], ["c", "a", "b", "d"], ["d", "c"], None, [], ["a"]]
    rows = [(k, 2, t) for k, t in enumerate(tags)] + [(0, 2, tags[0]), (7, 1, ["a", "b", "c", "d"])]
    games = spark.createDataFrame(rows, "game_id long, arrived_at int, tags array<string>")
    held = [sorted({t for t in found or [] if t}) for found in tags]
    n = Counter(part for found in held for k in range(1, 5) for part in combinations(found, k))
    want = {part: (count, count / 8 / prod(n[t,] / 8 for t in part)) for part, count in n.items() if len(part) > 1 and count * one_in >= 8}
    got = {tuple(row.tags): (row.games, pytest.approx(row.lift)) for row in frequent_sets(games, one_in).collect()}
    assert want == got and (one_in == 2 or want)


def test_a_catalog_without_games(spark):
    assert frequent_sets(golden_games(spark).limit(0)).count() == 0


def test_sets_of_many_tags_grow_from_all_their_parts(spark):
    """Twelve tags on every second game: each of their combinations is frequent."""
    tags = [f"t{k}" for k in range(12)]
    games = spark.range(40).selectExpr("id as game_id", "1 as arrived_at", f"if(id % 2 = 0, array({', '.join(map(repr, tags))}), array('t1')) as tags")
    found = frequent_sets(games, 2)
    assert found.count() == 2**12 - 12 - 1
    assert {row.games for row in found.select("games").distinct().collect()} == {20}
