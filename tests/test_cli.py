"""The command-line entry point starts the jobs with their folders and trigger."""

from tagtally.__main__ import build_parser, parse_trigger, start
from tagtally.plans import stores
from tagtally.sinks.versioned import ChangelogTable
from tagtally.streaming import jobs
from tests.fixtures import GOLDEN_PUBLISHER_TOTALS, GOLDEN_WORD_TOTALS, golden_games, stage_files


def test_triggers():
    assert parse_trigger("available-now") == {"availableNow": True}
    assert parse_trigger("500ms") == {"processingTime": "500 milliseconds"}
    assert parse_trigger("5s") == {"processingTime": "5 seconds"}
    assert parse_trigger("2min") == {"processingTime": "2 minutes"}


def test_publisher_and_tag_jobs_from_the_command_line(spark, tmp_path):
    folder = tmp_path / "landing"
    stage_files(spark, golden_games(spark), folder, [[0], [1], [2]])
    common = ["--source", str(folder), "--trigger", "available-now", "--max-files-per-trigger", "1"]
    args = build_parser().parse_args(
        ["publisher-tags", *common, "--checkpoint", str(tmp_path / "ck1"),
         "--store", str(tmp_path / "pub"), "--quarantine", str(tmp_path / "q")]
    )
    jobs.wait(start(spark, args))
    store = ChangelogTable(spark, str(tmp_path / "pub"), stores.pair_counts_schema("publisher"), ["publisher", "tag"])
    assert {(r.publisher, r.tag): r["count"] for r in store.read().collect()} == GOLDEN_PUBLISHER_TOTALS

    args = build_parser().parse_args(
        ["tag-counts", *common, "--checkpoint", str(tmp_path / "ck2"),
         "--store", str(tmp_path / "words"), "--period-store", str(tmp_path / "period")]
    )
    jobs.wait(start(spark, args))
    words = ChangelogTable(spark, str(tmp_path / "words"), stores.WORD_COUNTS, ["word"])
    assert {r.word: r["count"] for r in words.read().collect()} == GOLDEN_WORD_TOTALS
