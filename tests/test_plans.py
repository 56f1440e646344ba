"""Physical plans: JVM-only, pruned scans, and one shuffle per count."""

from tagtally.plans import reports, stores
from tagtally.sources.tables import Catalog
from tests.conftest import catalog_dirs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_run_without_python_and_shuffle_once(spark):
    catalog = catalog_dirs()[0]
    for name in ("word_totals", "publisher_tag_totals", "developer_tag_totals", "whole_tag_totals",
                 "word_counts_per_batch", "parse_game_docs", "rejection_summary"):
        plan = plan_text(getattr(reports, name)(spark, catalog))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert plan.count("Exchange") <= 1, (name, plan)


def test_scans_read_only_needed_columns(spark):
    catalog = catalog_dirs()[0]
    plan = plan_text(reports.publisher_tag_totals(spark, catalog))
    assert "ReadSchema: struct<developer:array<string>,publisher:array<string>,tags:array<string>>" in plan or (
        "title" not in plan and "price" not in plan
    )
    plan = plan_text(reports.word_totals(spark, catalog))
    assert "price" not in plan and "title" not in plan and "publisher" not in plan


def test_partial_aggregation_before_shuffle(spark):
    catalog = catalog_dirs()[0]
    plan = plan_text(reports.word_totals(spark, catalog))
    assert "partial_count" in plan


def test_top_tags_limit_each_group_before_the_shuffle(spark):
    catalog = catalog_dirs()[0]
    plan = plan_text(reports.top_tags_per_publisher(spark, catalog))
    assert plan.count("WindowGroupLimit") >= 2


def test_history_joins_batch_numbers_by_equality(spark):
    catalog = catalog_dirs()[0]
    plan = plan_text(reports.developer_tag_history(spark, catalog))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_store_upserts_scan_the_catalog_once(spark):
    tables = Catalog(spark, catalog_dirs()[0])
    plan = plan_text(stores.upsert_publisher_tag_totals(tables.games(), tables.publisher_tag_store()))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert plan.count("FileScan parquet") == 2


def test_latest_period_aggregates_by_hash(spark):
    plan = plan_text(reports.latest_period_word_counts(spark, catalog_dirs()[0]))
    assert "SortAggregate" not in plan


def test_history_never_shuffles_its_snapshot_rows(spark):
    """Also when the catalog is too large for the batch table to look small beforehand."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(reports.developer_tag_history(spark, catalog_dirs()[0]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2


def shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


def test_current_pairs_are_made_behind_the_shuffle_of_the_rows(spark):
    """Newest times, rows and final counts are shuffled, but never the pairs of each game."""
    assert shuffles(plan_text(reports.current_catalog_counts(spark, catalog_dirs()[0]))) == 3


def test_suggestions_shuffle_games_not_their_candidates(spark):
    plan = plan_text(reports.suggest_game_tags(spark, catalog_dirs()[0]))
    assert shuffles(plan) == 1


def test_market_shuffles_only_sums_after_gathering_each_game(spark):
    """Medians, games, publishers (names, then their number) and the years."""
    plan = plan_text(reports.tag_market_report(spark, catalog_dirs()[0]))
    assert "game_id" not in plan and shuffles(plan) == 5
