"""Every batch report with a reference query returns exactly that query's rows."""

import pytest

from tagtally.plans import reference_sql, reports
from tests.conftest import assert_same_rows, catalog_dirs

# The history is keys x batches; it is compared on the odd-rows copy only, to
# keep the suite quick, and row for row at every scale by the laws test.
LARGE = {"developer_tag_history"}
# Ties on arrived_at leave the chosen row open; only fixed columns compare.
TIE_OPEN = {"latest_game_versions"}


def cases():
    for name in reference_sql.names():
        for catalog in catalog_dirs():
            if name in LARGE and not catalog.endswith("odd"):
                continue
            yield pytest.param(name, catalog, id=f"{name}-{catalog.rsplit('/', 1)[-1]}")


@pytest.mark.parametrize("name,catalog", list(cases()))
def test_report_matches_reference(spark, tmp_path, name, catalog):
    df = getattr(reports, name)(spark, catalog)
    sql = reference_sql.load(name)
    if name in TIE_OPEN:
        df = df.select("game_id", "batch_id", "arrived_at")
        sql = f"SELECT game_id, batch_id, arrived_at FROM ({sql})"
    rows = assert_same_rows(df, sql, catalog, tmp_path)
    assert rows > 0


def test_merged_spellings_are_written_with_their_names(spark, tmp_path):
    reports.merge_spellings_job(spark, catalog_dirs()[0], str(tmp_path / "names"))
    for column in ("publisher", "tag"):
        names = spark.read.parquet(str(tmp_path / "names" / column))
        assert names.where("spelling is null or shown is null").isEmpty()
        assert names.count() == names.select("spelling").distinct().count() > names.select("shown").distinct().count()
        # A shown spelling stands for itself.
        assert names.where("spelling = shown").count() == names.select("shown").distinct().count()
