"""Approximate answers stay within their stated error against exact counts."""

import pytest
from pyspark.sql import functions as F

from tagtally.operators import pairs, sketches, words
from tests.conftest import catalog_dirs


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_approx_top_words_within_bounds(spark, catalog):
    from tagtally.sources.tables import Catalog

    games = Catalog(spark, catalog).games()
    exact = {r.word: r["count"] for r in words.word_totals(games).collect()}
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = sketches.approx_top_words(games, 20).collect()
    assert len(got) <= 20
    estimates = [r["count"] for r in got]
    assert estimates == sorted(estimates, reverse=True)
    returned = {r.word for r in got}
    for r in got:
        assert abs(r["count"] - exact[r.word]) <= 0.001 * n
        assert exact[r.word] >= twentieth - 0.002 * n
    for word, total in exact.items():
        if total > twentieth + 0.002 * n:
            assert word in returned


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_approx_distinct_publishers_within_five_percent(spark, catalog):
    from tagtally.sources.tables import Catalog

    games = Catalog(spark, catalog).games()
    exact = {
        r.tag: r.n
        for r in pairs.entity_tag_pairs(games, "publisher")
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.countDistinct("publisher").alias("n"))
        .collect()
    }
    got = {r.tag: r.publishers for r in sketches.approx_distinct_entities_per_tag(games, "publisher").collect()}
    assert got.keys() == exact.keys()
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n, (tag, got[tag], n)
