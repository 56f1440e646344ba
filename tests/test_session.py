"""The shared work folder comes from the session's checkpoint setting."""

from tagtally.session import checkpoint_dir, new_run_dir, shared_dir, written


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == checkpoint_dir(spark).rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-") and first != second


def test_catalog_reads_plain_table_folders(spark, tmp_path):
    from tagtally.sources.tables import Catalog
    from tests.fixtures import golden_games

    golden_games(spark).write.parquet(str(tmp_path / "games"))
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.path("games") == f"{tmp_path}/games"
    assert catalog.games().count() == 9
    assert catalog.path("game_docs") == f"{tmp_path}/game_docs.parquet"


def test_written_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    counts = written(spark.range(1000).selectExpr("id % 7 as key").groupBy("key").count(), "counts")
    assert not shuffle_files() - before
    assert {tuple(row) for row in counts.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
