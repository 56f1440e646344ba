import os
from pathlib import Path

import pytest

from tagtally.session import build_session

TABLES = (
    "games",
    "game_docs",
    "word_totals_store",
    "word_period_store",
    "publisher_tag_store",
    "developer_tag_store",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def catalog_dirs() -> list[str]:
    """Catalog folders the comparisons run on: a small scale and the odd-rows copy."""
    root = data_root()
    return [str(root / name) for name in ("sf0.01", "odd") if (root / name).exists()]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tagtally-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.ui.showConsoleProgress": "false",
              "spark.driver.memory": "8g",
              "spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(catalog: str):
    """A DuckDB connection with one view per catalog table."""
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        path = Path(catalog) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, sql: str, catalog: str, out_dir: Path) -> int:
    """Spark rows equal the reference query's rows as multisets; returns the row count."""
    target = out_dir / "result"
    df.write.mode("overwrite").parquet(str(target))
    con = duck(catalog)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{target}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    columns = ", ".join(f'"{c}"' for c in df.columns)
    extra = con.execute(f"SELECT count(*) FROM (SELECT {columns} FROM got EXCEPT ALL SELECT {columns} FROM want)").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM (SELECT {columns} FROM want EXCEPT ALL SELECT {columns} FROM got)").fetchone()[0]
    if extra or missing:
        sample = con.execute(
            f"SELECT * FROM (SELECT {columns} FROM got EXCEPT ALL SELECT {columns} FROM want) LIMIT 5"
        ).fetchall()
        want_sample = con.execute(
            f"SELECT * FROM (SELECT {columns} FROM want EXCEPT ALL SELECT {columns} FROM got) LIMIT 5"
        ).fetchall()
        raise AssertionError(
            f"{extra} unexpected rows, {missing} missing rows; e.g. got {sample} want {want_sample}"
        )
    return con.execute("SELECT count(*) FROM want").fetchone()[0]
