"""Streaming jobs: stream equals batch, restarts, replays and exactly-once outputs."""


import pytest
from pyspark.sql import functions as F

from tagtally import schemas
from tagtally.operators import pairs, words
from tagtally.plans import stores
from tagtally.sinks.versioned import EpochLog, SnapshotTable
from tagtally.sources.tables import Catalog
from tagtally.streaming import jobs
from tagtally.streaming.jobs import Source, wait
from tests.conftest import data_root
from tests.fixtures import GOLDEN_WORD_TOTALS, add_file, games_rows, golden_games, stage_files


def same_rows(a, b):
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def odd_games(spark):
    return Catalog(spark, str(data_root() / "odd")).games()


def test_word_totals_restart_counts_only_the_new_file(spark, tmp_path):
    games = golden_games(spark)
    folder = tmp_path / "landing"
    stage_files(spark, games, folder, [[0], [1], [2]])
    store = SnapshotTable(spark, str(tmp_path / "totals"), stores.WORD_COUNTS)
    source = Source(str(folder), max_files_per_trigger=1)
    wait(jobs.word_totals_job(spark, source, store, str(tmp_path / "ck")))
    assert {r.word: r["count"] for r in store.read().collect()} == GOLDEN_WORD_TOTALS
    assert store.latest_version() == 3

    # A restart with nothing new changes nothing.
    wait(jobs.word_totals_job(spark, source, store, str(tmp_path / "ck")))
    assert {r.word: r["count"] for r in store.read().collect()} == GOLDEN_WORD_TOTALS

    extra = spark.createDataFrame(games_rows([(10, 3, ["Acme"], ["Orbit"], ["Action"])]), schemas.GAMES)
    add_file(spark, extra, folder, "late")
    wait(jobs.word_totals_job(spark, source, store, str(tmp_path / "ck")))
    after = {r.word: r["count"] for r in store.read().collect()}
    assert after == {**GOLDEN_WORD_TOTALS, "Action": 5}


def test_replayed_micro_batch_rewrites_the_same_snapshot(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path / "store"), stores.WORD_COUNTS)
    sink = jobs.upsert_sink(store, ["word"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "word string, count bigint")
    sink(first, 0)
    sink(second, 1)
    once = sorted(store.read().collect())
    sink(second, 1)
    assert sorted(store.read().collect()) == once == [("a", 1), ("b", 5), ("c", 1)]


def test_tag_counts_job_keeps_untouched_store_rows(spark, tmp_path):
    games = golden_games(spark)
    folder = tmp_path / "landing"
    stage_files(spark, games, folder, [[0], [1], [2]])
    # Made-up stored rows: a duplicated word, a wrapped negative count, a word not in the input.
    seed_totals = spark.createDataFrame(
        [("Action", 100), ("Action", 7), ("Zombie", -5), ("Zombie", 3), ("Indie", 1)], "word string, count bigint"
    )
    seed_period = spark.createDataFrame(
        [("Action", None, 9), ("Quiet", None, -2)], "word string, batch_id bigint, count bigint"
    )
    totals = SnapshotTable(spark, str(tmp_path / "totals"), stores.WORD_COUNTS, seed_totals)
    period = SnapshotTable(spark, str(tmp_path / "period"), jobs.PERIOD, seed_period)
    source = Source(str(folder), max_files_per_trigger=1)
    wait(jobs.tag_counts_job(spark, source, totals, period, str(tmp_path / "ck")))
    got = sorted((r.word, r["count"]) for r in totals.read().collect())
    want = sorted(list(GOLDEN_WORD_TOTALS.items()) + [("Zombie", -5), ("Zombie", 3)])
    assert got == want
    latest = {r.word: (r.batch_id, r["count"]) for r in period.read().collect()}
    assert latest["Action"] == (1, 2) and latest["Indie"] == (2, 1) and latest["Quiet"] == (None, -2)


def test_pair_job_quarantines_and_upserts_null_safe(spark, tmp_path):
    # Made-up catalog rows and stored rows for the test.
    docs = [
        (1, 0, ["Acme"], ["Orbit"], ["Action", None]),
        (2, 0, None, ["Orbit"], ["Action"]),
        (3, 1, ["Birch"], ["Orbit", None], ["Indie"]),
        (4, 1, ["Birch"], ["Orbit"], None),
        (5, 1, ["Cedar"], ["Orbit"], [None]),
    ]
    games = spark.createDataFrame(games_rows(docs), schemas.GAMES)
    folder = tmp_path / "landing"
    stage_files(spark, games, folder, [[0], [1]])
    seed = spark.createDataFrame(
        [("Orbit", None, 40), ("Orbit", None, 41), ("Other", "X", 3)], "publisher string, tag string, count bigint"
    )
    store = SnapshotTable(spark, str(tmp_path / "store"), stores.pair_counts_schema("publisher"), seed)
    quarantine = EpochLog(spark, str(tmp_path / "quarantine"), jobs.REJECTED)
    source = Source(str(folder), max_files_per_trigger=1)
    wait(jobs.pair_counts_job(spark, source, "publisher", store, quarantine, str(tmp_path / "ck"), preview_rows=50))
    got = sorted(store.read().collect(), key=repr)
    want = sorted(
        [("Orbit", "Action", 2), ("Orbit", None, 2), ("Other", "X", 3)], key=repr
    )
    assert [tuple(r) for r in got] == want
    reasons = sorted((r.game_id, r.reason) for r in quarantine.read().collect())
    assert reasons == [(3, "null_publisher"), (4, "missing_tags")]


@pytest.fixture(scope="module")
def odd_cut(spark, tmp_path_factory):
    """The odd-rows catalog as five files cut across batch boundaries."""
    games = odd_games(spark)
    folder = tmp_path_factory.mktemp("odd") / "landing"
    cut = games.withColumn("_cut", F.floor(F.col("game_id") / 2000).cast("int") % 3)
    stage_files(spark, cut, folder, [[i] for i in range(3)], column="_cut")
    return games, Source(str(folder), max_files_per_trigger=1)


def run_store(spark, tmp_path, schema, make):
    store = SnapshotTable(spark, str(tmp_path / "store"), schema)
    wait(make(store, str(tmp_path / "ck")))
    return store.read()


def test_per_batch_counts_do_not_depend_on_trigger_cuts(spark, tmp_path, odd_cut):
    games, source = odd_cut
    got = run_store(spark, tmp_path, jobs.BATCH_WORDS,
                    lambda st, ck: jobs.word_counts_per_batch_job(spark, source, st, ck))
    assert same_rows(got, words.word_counts_per_batch(games))


def test_latest_period_does_not_depend_on_trigger_cuts(spark, tmp_path, odd_cut):
    games, source = odd_cut
    got = run_store(spark, tmp_path, jobs.PERIOD, lambda st, ck: jobs.latest_period_job(spark, source, st, ck))
    assert same_rows(got, words.latest_period_word_counts(games))


def test_batch_sizes_and_whole_tags_stream_equal_batch(spark, tmp_path, odd_cut):
    games, source = odd_cut
    sizes = run_store(spark, tmp_path / "s", jobs.BATCH_SIZES, lambda st, ck: jobs.batch_sizes_job(spark, source, st, ck))
    assert same_rows(sizes, words.batch_sizes(games))
    tags = run_store(spark, tmp_path / "t", jobs.counts_schema("tag"),
                     lambda st, ck: jobs.whole_tag_totals_job(spark, source, st, ck))
    assert same_rows(tags, words.whole_tag_totals(games))


def test_pair_totals_and_profiles_stream_equal_batch(spark, tmp_path, odd_cut):
    games, source = odd_cut
    totals = SnapshotTable(spark, str(tmp_path / "totals"), stores.pair_counts_schema("publisher"))
    profiles = SnapshotTable(spark, str(tmp_path / "profiles"), jobs.profiles_schema("publisher"))
    wait(jobs.publisher_profiles_job(spark, source, totals, profiles, str(tmp_path / "ck")))
    batch_totals = pairs.entity_tag_totals(games, "publisher")
    assert same_rows(totals.read(), batch_totals)
    from tagtally.operators.rankings import tag_profiles

    want = {r.publisher: [tuple(e) for e in r.profile] for r in tag_profiles(batch_totals, "publisher").collect()}
    got = {r.publisher: [tuple(e) for e in r.profile] for r in profiles.read().collect()}
    assert got == want


def test_fan_out_outputs_equal_batch(spark, tmp_path, odd_cut):
    games, source = odd_cut
    per_batch = SnapshotTable(spark, str(tmp_path / "pb"), jobs.BATCH_WORDS)
    totals = SnapshotTable(spark, str(tmp_path / "tot"), stores.WORD_COUNTS)
    wait(jobs.fan_out_job(spark, source, per_batch, totals, str(tmp_path / "ck")))
    assert same_rows(totals.read(), words.word_totals(games))
    assert same_rows(per_batch.read(), words.word_counts_per_batch(games))


def history_run(spark, tmp_path, games, groups, late=None):
    folder = tmp_path / "landing"
    stage_files(spark, games, folder, groups)
    if late is not None:
        add_file(spark, late, folder, "late")
    out = str(tmp_path / "history")
    source = Source(str(folder), max_files_per_trigger=1)
    wait(jobs.pair_history_job(spark, source, "developer", out, str(tmp_path / "state"), str(tmp_path / "ck")))
    return jobs.read_history(spark, out, "developer")


def test_delivery_is_exactly_once_across_restart(spark, tmp_path):
    games = odd_games(spark)
    folder = tmp_path / "landing"
    ids = sorted(r.batch_id for r in games.select("batch_id").distinct().collect())
    half = len(ids) // 2
    stage_files(spark, games.where(F.col("batch_id").isin(ids[:half])), folder, [ids[:half]])
    source = Source(str(folder), max_files_per_trigger=1)
    sink = str(tmp_path / "sink")
    wait(jobs.deliver_games_job(spark, source, sink, str(tmp_path / "ck")))
    add_file(spark, games.where(F.col("batch_id").isin(ids[half:])), folder, "rest")
    wait(jobs.deliver_games_job(spark, source, sink, str(tmp_path / "ck")))
    assert same_rows(spark.read.schema(schemas.GAMES).parquet(sink), games)


def test_changelog_store_equals_rewritten_store_across_compactions(spark, tmp_path, odd_cut):
    from tagtally.sinks.versioned import ChangelogTable

    games, source = odd_cut
    seed = spark.createDataFrame(
        [("Action", 100), ("Action", 7), ("Zombie", -5), ("Zombie", 3)], "word string, count bigint"
    )
    store = ChangelogTable(spark, str(tmp_path / "log"), stores.WORD_COUNTS, ["word"], seed, compact_every=2)
    wait(jobs.word_totals_job(spark, source, store, str(tmp_path / "ck")))
    assert store.snapshots.latest_version() == 2
    want = words.word_totals(games).unionByName(seed.where("word = 'Zombie'"))
    assert same_rows(store.read(), want)


def test_changelog_replay_leaves_store_unchanged(spark, tmp_path):
    from tagtally.sinks.versioned import ChangelogTable

    store = ChangelogTable(spark, str(tmp_path / "log"), stores.WORD_COUNTS, ["word"], compact_every=3)
    sink = jobs.upsert_sink(store, ["word"])
    batches = [
        spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint"),
        spark.createDataFrame([("b", 5)], "word string, count bigint"),
        spark.createDataFrame([("c", 1), ("a", 4)], "word string, count bigint"),
        spark.createDataFrame([("b", 6)], "word string, count bigint"),
    ]
    for epoch, batch in enumerate(batches):
        sink(batch, epoch)
    once = sorted(store.read().collect())
    sink(batches[2], 2)
    sink(batches[3], 3)
    assert sorted(store.read().collect()) == once == [("a", 4), ("b", 6), ("c", 1)]
    assert sorted(store.read(below=2).collect()) == [("a", 1), ("b", 5)]


def test_changelog_prunes_changes_covered_by_compactions(spark, tmp_path):
    from tagtally.sinks.versioned import ChangelogTable

    store = ChangelogTable(spark, str(tmp_path / "log"), stores.WORD_COUNTS, ["word"], compact_every=2)
    sink = jobs.upsert_sink(store, ["word"])
    for epoch in range(7):
        sink(spark.createDataFrame([("w", epoch), (f"k{epoch}", 1)], "word string, count bigint"), epoch)
    kept = sorted(int(p.name.split("=")[1]) for p in (tmp_path / "log" / "changes").iterdir())
    assert kept == [4, 5, 6]
    rows = dict((r.word, r["count"]) for r in store.read().collect())
    assert rows == {"w": 6, **{f"k{e}": 1 for e in range(7)}}


@pytest.mark.parametrize("kind", ["snapshot", "changelog"])
def test_read_modify_write_stores_are_replay_safe(spark, tmp_path, kind):
    from tagtally.sinks.versioned import ChangelogTable

    if kind == "changelog":
        period = ChangelogTable(spark, str(tmp_path / "p"), jobs.PERIOD, ["word"], compact_every=2)
        totals = ChangelogTable(spark, str(tmp_path / "t"), stores.WORD_COUNTS, ["word"], compact_every=2)
    else:
        period = SnapshotTable(spark, str(tmp_path / "p"), jobs.PERIOD)
        totals = SnapshotTable(spark, str(tmp_path / "t"), stores.WORD_COUNTS)
    schema = "batch_id bigint, word string, count bigint"
    triggers = [
        spark.createDataFrame([(0, "a", 2), (1, "b", 1)], schema),
        spark.createDataFrame([(1, "a", 3), (0, "b", 4)], schema),
        spark.createDataFrame([(1, "a", 1), (2, "c", 5)], schema),
    ]

    def run(epoch):
        counts = triggers[epoch]
        jobs.write_changes(period, jobs.latest_period_changes(period.before(epoch), counts), ["word"], epoch)
        words_delta = counts.groupBy("word").agg(F.sum("count").alias("count"))
        jobs.write_changes(totals, jobs.added_counts(totals.before(epoch), words_delta, ["word"]), ["word"], epoch)

    for epoch in range(3):
        run(epoch)
    run(2)
    run(2)
    latest = sorted(tuple(r) for r in period.read().collect())
    assert latest == [("a", 1, 4), ("b", 1, 1), ("c", 2, 5)]
    assert sorted(tuple(r) for r in totals.read().collect()) == [("a", 6), ("b", 5), ("c", 5)]


def test_epoch_log_compacts_and_stays_replay_safe(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path / "log"), stores.WORD_COUNTS, compact_every=2)
    batches = [spark.createDataFrame([(f"w{e}", e)], "word string, count bigint") for e in range(7)]
    for epoch, batch in enumerate(batches):
        log.write(batch, epoch)
    log.write(batches[5], 5)
    log.write(batches[6], 6)
    assert sorted(tuple(r) for r in log.read().collect()) == [(f"w{e}", e) for e in range(7)]
    assert sorted(tuple(r) for r in log.read(below=5).collect()) == [(f"w{e}", e) for e in range(5)]
    folders = sorted(p.name for p in (tmp_path / "log").iterdir())
    assert "compacted=6" in folders and "epoch=0" not in folders and "epoch=6" in folders
    # Each segment holds only the epochs since the previous one.
    segment = spark.read.parquet(str(tmp_path / "log" / "compacted=6")).collect()
    assert sorted(tuple(r) for r in segment) == [("w4", 4), ("w5", 5)]
