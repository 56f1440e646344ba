"""Per-trigger counts and per-batch previews of the streaming jobs."""

from pyspark.sql import functions as F

from tagtally.operators import rankings, words
from tagtally.sinks.versioned import EpochLog
from tagtally.streaming import jobs
from tagtally.streaming.jobs import Source, wait
from tests.fixtures import GOLDEN_WORD_TOTALS, golden_games, stage_files


def test_trigger_counts_add_up_to_totals(spark, tmp_path):
    folder = tmp_path / "landing"
    stage_files(spark, golden_games(spark), folder, [[0], [1], [2]])
    log = EpochLog(spark, str(tmp_path / "per_trigger"), jobs.TRIGGER_WORDS)
    (query,) = jobs.trigger_word_counts_job(
        spark, Source(str(folder), max_files_per_trigger=1), log, str(tmp_path / "ck"),
        {"processingTime": "200 milliseconds"},
    )
    query.processAllAvailable()
    query.stop()
    rows = log.read()
    assert rows.select("trigger_id").distinct().count() == 3
    summed = {r.word: r.total for r in rows.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    assert summed == GOLDEN_WORD_TOTALS


def test_preview_keeps_first_ten_words_of_each_batch(spark, tmp_path):
    games = golden_games(spark)
    folder = tmp_path / "landing"
    stage_files(spark, games, folder, [[0], [1], [2]])
    log = EpochLog(spark, str(tmp_path / "preview"), jobs.BATCH_WORDS)
    wait(jobs.preview_job(spark, Source(str(folder), max_files_per_trigger=1), log, str(tmp_path / "ck"), rows=2))
    want = rankings.preview_per_batch(words.word_counts_per_batch(games), ["word"], 2)
    got = sorted(tuple(r) for r in log.read().collect())
    assert got == sorted(tuple(r) for r in want.select("batch_id", "word", "count").collect())
    assert got == [(0, "Action", 2), (0, "Free", 1), (1, "Action", 2), (1, "Puzzle", 1), (2, "", 1), (2, "1000", 1)]
