"""What the streaming jobs print, and stores that meet a new checkpoint."""

import pytest

from tagtally.plans import stores
from tagtally.sinks.versioned import ChangelogTable, EpochLog, SnapshotTable
from tagtally.streaming import jobs, runs
from tests.conftest import catalog_dirs


def printed_rows(text: str) -> int:
    """Rows of the printed tables, without their headings."""
    lines = [line for line in text.splitlines() if line.startswith("|")]
    return len(lines) - sum("|count" in line for line in lines)


def test_every_batch_has_its_preview(spark, capsys):
    kept = runs.tag_counts_preview_job(spark, catalog_dirs()[0])
    assert printed_rows(capsys.readouterr().out) == kept.count() > 1000
    assert kept.groupBy("batch_id").count().where("count > 10").isEmpty()


def test_pair_job_previews_every_batch(spark, capsys):
    catalog = catalog_dirs()[0]
    runs.publisher_tag_counts_job(spark, catalog)
    from tagtally.plans import reports

    sizes = reports.publisher_tag_counts_per_batch(spark, catalog).groupBy("batch_id").count()
    expected = sizes.selectExpr("sum(least(count, 50))").first()[0]
    assert printed_rows(capsys.readouterr().out) == expected


@pytest.mark.parametrize("kind", ["changelog", "snapshot"])
def test_a_new_checkpoint_on_a_used_store_is_refused(spark, tmp_path, kind):
    path, source = str(tmp_path / "store"), jobs.Source(f"{catalog_dirs()[0]}/games.parquet")

    def store():
        if kind == "changelog":
            return ChangelogTable(spark, path, stores.WORD_COUNTS, ["word"])
        return SnapshotTable(spark, path, stores.WORD_COUNTS)

    jobs.wait(jobs.word_totals_job(spark, source, store(), str(tmp_path / "first")))
    before = store().read().count()
    jobs.wait(jobs.word_totals_job(spark, source, store(), str(tmp_path / "first")))
    with pytest.raises(ValueError, match="new checkpoint"):
        jobs.word_totals_job(spark, source, store(), str(tmp_path / "second"))
    assert store().read().count() == before


def test_a_new_checkpoint_on_a_used_log_is_refused(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path / "log"), jobs.BATCH_WORDS)
    log.write(spark.createDataFrame([(1, "a", 1)], jobs.BATCH_WORDS), 0)
    with pytest.raises(ValueError, match="new checkpoint"):
        jobs.preview_job(spark, jobs.Source(f"{catalog_dirs()[0]}/games.parquet"), log, str(tmp_path / "checkpoint"))
