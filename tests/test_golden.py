"""Hand-worked expected results on the nine-document catalog."""

from pyspark.sql import functions as F

from tagtally.operators import pairs, words
from tests.fixtures import (
    GOLDEN_DEVELOPER_TOTALS,
    GOLDEN_LATEST_PERIOD,
    GOLDEN_PUBLISHER_TOTALS,
    GOLDEN_WORD_TOTALS,
    golden_games,
)


def test_word_totals(spark):
    got = {r.word: r["count"] for r in words.word_totals(golden_games(spark)).collect()}
    assert got == GOLDEN_WORD_TOTALS


def test_words_cut_from_lines_keep_leading_empty_piece(spark):
    lines = {r.game_id: r.line for r in words.clean_tag_lines(golden_games(spark)).collect()}
    assert lines[8] == " 1000 Cuts"
    assert lines[4] == "ary"
    assert lines[9] == "Indie null"
    assert 7 not in lines


def test_word_counts_per_batch_sum_to_totals(spark):
    per_batch = words.word_counts_per_batch(golden_games(spark))
    summed = {r.word: r.total for r in per_batch.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    assert summed == GOLDEN_WORD_TOTALS
    action = {r.batch_id: r["count"] for r in per_batch.where("word = 'Action'").collect()}
    assert action == {0: 2, 1: 2}


def test_latest_period(spark):
    got = {r.word: (r.batch_id, r["count"]) for r in words.latest_period_word_counts(golden_games(spark)).collect()}
    assert got == GOLDEN_LATEST_PERIOD


def test_pair_totals(spark):
    games = golden_games(spark)
    dev = {(r.developer, r.tag): r["count"] for r in pairs.entity_tag_totals(games, "developer").collect()}
    pub = {(r.publisher, r.tag): r["count"] for r in pairs.entity_tag_totals(games, "publisher").collect()}
    assert dev == GOLDEN_DEVELOPER_TOTALS
    assert pub == GOLDEN_PUBLISHER_TOTALS


def test_whole_tags_keep_null_and_blank(spark):
    got = {r.tag: r["count"] for r in words.whole_tag_totals(golden_games(spark)).collect()}
    assert got[None] == 1 and got[""] == 2 and got["Action"] == 4 and got["Free to Play"] == 1
