"""Game histories, merged exports, replayed quarantines and repeated listings against brute force."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagtally import schemas
from tagtally.operators.listings import connected, duplicate_listings
from tagtally.sources.tables import Catalog
from tagtally.streaming import runs, versions
from tagtally.streaming.jobs import AVAILABLE_NOW, Source, wait
from tests.conftest import catalog_dirs
from tests.test_catalog_jobs import stage

DAY = datetime(2026, 3, 2)


def counted(rows):
    return Counter(repr(tuple(row)) for row in rows)


# --------------------------------------------------------------------------- history


@pytest.fixture(scope="module")
def revised(spark):
    """Few games with many versions, repeated rows and different documents of one moment."""
    games = spark.read.schema(schemas.GAMES).parquet(f"{catalog_dirs()[-1]}/games.parquet").where("game_id % 20 = 0")
    return games.withColumn("game_id", F.col("game_id") % 7).withColumn("arrived_at", F.date_trunc("hour", "arrived_at")).persist()


def test_versions_of_one_file_are_dealt_to_many_tasks(spark, revised):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = versions.arrived_versions(revised.coalesce(1)).select("game_id", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({row.task for row in dealt}) > 1
    assert len(dealt) == len({row.game_id for row in dealt})


def periods(rows):
    """Each document with its period, worked out from all rows at once."""
    times = defaultdict(set)
    for row in rows:
        times[row.game_id].add(row.arrived_at)
    found = set()
    for row in rows:
        later = [t for t in times[row.game_id] if t > row.arrived_at]
        values = [row[name] for name in versions.DOCUMENT.names]
        found.add(repr((row.game_id, *values, row.arrived_at, min(later, default=None))))
    return Counter(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_history_in_any_order_of_delivery(spark, revised, tmp_path, seed):
    folder = str(tmp_path / "games")
    stage(revised, folder, 4, seed)
    history = versions.history_table(spark, str(tmp_path / "history"))

    def start(trigger):
        return versions.game_history_job(spark, Source(folder, 1), history, str(tmp_path / "checkpoint"), trigger)

    runs.run_with_restarts(start)
    rows = revised.collect()
    want = periods(rows)
    assert counted(versions.versions(history.read()).collect()) == want
    wait(start(AVAILABLE_NOW))
    assert counted(versions.versions(history.read()).collect()) == want

    moment = sorted(row.arrived_at for row in rows)[len(rows) // 2]
    held = versions.catalog_as_of(history, moment).collect()
    newest = {}
    for row in rows:
        if row.arrived_at <= moment:
            newest[row.game_id] = max(row.arrived_at, newest.get(row.game_id, row.arrived_at))
    assert {row.game_id: row.valid_from for row in held} == newest


# --------------------------------------------------------------------------- merging an export


def export_lines(spark, bodies):
    rows = [(k, body, "made-up.json", DAY + timedelta(hours=k % 5)) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.GAME_DOCS)


# --------------------------------------------------------------------------- replaying a quarantine

# Made-up damage: what can be mended, and what cannot.
SET_ASIDE = [
    '﻿ {"appid": 1, "tags": ["T"]} , ,\n', '{"appid": 2, "tags": {"b": 3, "Z": 1, "é": 2, "a b": 0}},', '﻿﻿{"appid": 3}',
    '{"appid": 4, "tags": {}}', '{"appid": 5, "tags": {"x": 1}, "developer": {"y": 1}}', '{"appid": 6, "tags": ["T"', "", " , ,", None, "[],",
    '{"appid": 7},{"appid": 8},',
]


# --------------------------------------------------------------------------- repeated listings


def reached(links):
    """The least item that each item reaches, by following links until nothing changes."""
    least = {item: item for link in links for item in link}
    while True:
        moved = False
        for a, b in links:
            low = min(least[a], least[b])
            moved |= least[a] != low or least[b] != low
            least[a] = least[b] = low
        if not moved:
            return least


def test_listings_with_a_title_and_a_developer_in_common(spark):
    # Made-up listings: spellings, sequels, blank and null names, an older version, and two rows that bridge two titles.
    rows = [
        (1, 2, "Star  Fall", ["Acme", "Birch"]), (2, 2, " star fall", ["BIRCH "]), (3, 2, "Star Fall 2", ["Acme"]), (4, 2, "STAR FALL", ["Cedar"]),
        (5, 2, "Star Fall", ["Cedar", "Cedar", None]), (6, 2, " ", ["Acme"]), (7, 2, " ", ["Acme"]), (8, 2, None, ["Acme"]), (9, 2, "Moon", [" "]),
        (10, 2, "Moon", [" ", ""]), (11, 2, "Sun", None), (12, 1, "Star Fall", ["Acme"]), (12, 2, "Dusk", ["Acme"]),
        (13, 2, "Dusk", ["acme"]), (13, 2, "Star Fall 2", ["acme"]), (13, 2, "Dusk", ["acme"]), (14, 2, "É", ["Acme"]), (15, 2, "é", ["Acme"]),
    ]
    games = spark.createDataFrame(rows, "game_id long, arrived_at int, title string, developer array<string>")
    found = {row.game_id: (row.group_id, row.listings) for row in duplicate_listings(games).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 4: (4, 2), 5: (4, 2), 3: (3, 3), 12: (3, 3), 13: (3, 3)}
    assert duplicate_listings(games.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_groups_of_long_chains(spark, shape):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    links = list(zip(ids, ids[1:])) if shape == "chain" else [tuple(random.Random(k).sample(ids, 2)) for k in range(45)]
    members = spark.createDataFrame([(item, k) for k, link in enumerate(links) for item in link], "item long, key long")
    assert {row.item: row.group_id for row in connected(members, "item", ["key"]).collect()} == reached(links)


def test_listings_of_a_catalog(spark):
    games = Catalog(spark, catalog_dirs()[0]).games()
    newest, names = {}, defaultdict(set)
    rows = games.select("game_id", "arrived_at", "title", "developer").collect()
    for row in rows:
        newest[row.game_id] = max(row.arrived_at, newest.get(row.game_id, row.arrived_at))

    def plain(name):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in name or "")
        return " ".join(part for part in lower.split(" ") if part)

    for row in rows:
        if row.arrived_at == newest[row.game_id]:
            for developer in row.developer or []:
                if plain(row.title) and plain(developer):
                    names[plain(row.title), plain(developer)].add(row.game_id)
    least = reached([(min(held), item) for held in names.values() for item in held if item != min(held)])
    sizes = Counter(least.values())
    assert {tuple(row) for row in duplicate_listings(games).collect()} == {(item, low, sizes[low]) for item, low in least.items()}
    assert least
