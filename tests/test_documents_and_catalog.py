"""Result documents, latest versions, rejections and store repairs, checked by brute force."""

import json

import pytest

from tagtally import schemas
from tagtally.operators import catalog as catalog_ops
from tagtally.operators import pairs, rankings
from tagtally.plans import stores
from tagtally.sinks.keyed import upsert
from tagtally.sources.tables import Catalog
from tests.conftest import catalog_dirs
from tests.fixtures import games_rows


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_result_documents_parse_back_to_their_row(spark, catalog):
    totals = pairs.entity_tag_totals(Catalog(spark, catalog).games(), "publisher")
    rows = rankings.result_documents(totals, "publisher").collect()
    assert rows
    for r in rows:
        doc = json.loads(r.document)
        want = {"publisher": r.publisher, "count": r["count"]}
        if r.tag is not None:
            want["tag"] = r.tag
        assert doc == want


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_latest_versions_by_brute_force(spark, catalog):
    games = Catalog(spark, catalog).games()
    best = {}
    for r in games.select("game_id", "batch_id", "arrived_at").collect():
        if r.game_id not in best or r.arrived_at > best[r.game_id][1]:
            best[r.game_id] = (r.batch_id, r.arrived_at)
    got = {r.game_id: (r.batch_id, r.arrived_at) for r in catalog_ops.latest_versions(games).collect()}
    assert got == best


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_rejected_plus_accepted_equal_remaining_rows(spark, catalog):
    games = Catalog(spark, catalog).games()
    remaining = pairs.drop_blank_developer(games).count()
    for entity in ("developer", "publisher"):
        rejected = pairs.rejected_games(games, entity).count()
        accepted = pairs.accepted_games(games, entity).count()
        assert rejected + accepted == remaining


def test_upsert_matches_null_tags_only_with_null_tags(spark):
    old = spark.createDataFrame(
        [("P", None, 1), ("P", None, 2), ("P", "", 3), ("Q", "x", 4), ("Q", "x", 5)],
        "publisher string, tag string, count bigint",
    )
    new = spark.createDataFrame([("P", None, 10), ("Q", "y", 7)], "publisher string, tag string, count bigint")
    got = sorted((tuple(r) for r in upsert(old, new, ["publisher", "tag"]).collect()), key=repr)
    want = sorted([("P", None, 10), ("P", "", 3), ("Q", "x", 4), ("Q", "x", 5), ("Q", "y", 7)], key=repr)
    assert got == want
    again = upsert(upsert(old, new, ["publisher", "tag"]), new, ["publisher", "tag"])
    assert sorted((tuple(r) for r in again.collect()), key=repr) == want


def test_repair_takes_latest_write_then_larger_count(spark):
    from datetime import datetime

    t1, t2 = datetime(2026, 1, 1), datetime(2026, 2, 1)
    # Made-up store rows: the developer name sits in the publisher column.
    store = spark.createDataFrame(
        [("D", "a", 1, t1), ("D", "a", 5, t2), ("D", "a", 3, t2), ("D", None, 2, t1), ("D", None, 9, t1)],
        schemas.PAIR_STORE,
    )
    got = {(r.developer, r.tag): (r["count"], r.updated_at) for r in stores.repair_developer_tag_store(store).collect()}
    assert got == {("D", "a"): (5, t2), ("D", None): (9, t1)}


def test_preview_keeps_first_rows_in_key_order(spark):
    rows = [(0, "P", t, 1) for t in ["b", None, "a", "c"]] + [(1, "P", "z", 2)]
    per_batch = spark.createDataFrame(rows, "batch_id bigint, publisher string, tag string, count bigint")
    got = sorted(((r.batch_id, r.tag) for r in rankings.preview_per_batch(per_batch, ["publisher", "tag"], 2).collect()), key=repr)
    assert got == sorted([(0, None), (0, "a"), (1, "z")], key=repr)


def test_top_tags_put_null_after_equal_counts(spark):
    totals = spark.createDataFrame(
        [("P", None, 3), ("P", "b", 3), ("P", "a", 3), ("P", "c", 9)], "publisher string, tag string, count bigint"
    )
    got = [(r["rank"], r.tag) for r in rankings.top_tags(totals, "publisher", 5).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, None)]


def test_rejection_reasons_in_order(spark):
    # Made-up catalog rows, one per defect.
    docs = [
        (1, 0, None, ["P"], ["t"]),
        (2, 0, ["D"], ["P"], None),
        (3, 0, ["D", None], ["P"], ["t"]),
        (4, 0, [None], ["P"], []),
        (5, 0, ["", None], None, None),
        (6, 0, [], None, None),
    ]
    games = spark.createDataFrame(games_rows(docs), schemas.GAMES)
    dev = {r.game_id: r.reason for r in pairs.rejected_games(games, "developer").collect()}
    pub = {r.game_id: r.reason for r in pairs.rejected_games(games, "publisher").collect()}
    assert dev == {1: "missing_developer", 2: "missing_tags", 3: "null_developer"}
    assert pub == {2: "missing_tags", 6: "missing_publisher"}
    summary = {(r.job, r.reason): r.rows for r in pairs.rejection_summary(games).collect()}
    assert summary[("developer", "blank_developer")] == 1
    assert summary[("publisher", "blank_developer")] == 1
