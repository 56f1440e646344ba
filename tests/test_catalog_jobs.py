"""Jobs that follow revisions and late rows, and JSON Lines files as a source."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtally import schemas
from tagtally.sources.json_lines import exported_games, parse_lines, read_json_lines, rejected_lines
from tagtally.streaming import runs
from tagtally.streaming.jobs import Source, wait
from tests.conftest import catalog_dirs
from tests.test_parse_game_docs import ODD_LINES, brute_force_parse


def stage(games, folder, files, seed):
    """Write the rows in files whose order has nothing to do with arrival."""
    games.withColumn("file", F.pmod(F.hash("game_id", "arrived_at", F.lit(seed)), F.lit(files))).repartitionByRange(
        files, "file").drop("file").write.parquet(folder)


def rows(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def odd_games(spark):
    games = spark.read.schema(schemas.GAMES).parquet(f"{catalog_dirs()[-1]}/games.parquet")
    # Revisions of a few games only, so that many pairs come and go.
    return games.withColumn("game_id", F.col("game_id") % 70).persist()


def write_lines(folder, bodies, files):
    """Files with different line ends; some start with a byte-order mark."""
    folder.mkdir()
    for k in range(files):
        end = ["\n", "\r\n"][k % 2]
        (folder / f"part {k}.json").write_bytes(end.join(bodies[k::files]).encode() + b"\n" * (k % 3 == 0))


@pytest.mark.parametrize("files", [1, 3])
def test_json_lines_as_table_and_stream(spark, tmp_path, files):
    # Made-up lines: damaged ones, one with a byte-order mark first in its file, and sound ones.
    bodies = [ODD_LINES[1], *[body.replace("\n", " ") for body in ODD_LINES if body]]
    bodies += [json.dumps({"appid": k, "name": f"é {k}", "tags": ["T"], "price": price, "release_date": date})
               for k, (price, date) in enumerate([(1, "x"), (2.5, None), ("3", 4), (None, ""), (1e30, "Soon"), (True, ["a"])] * 2)]
    bodies[1:] = random.Random(files).sample(bodies[1:], len(bodies) - 1)
    write_lines(tmp_path / "export", bodies, files)

    def typed(body):
        doc = brute_force_parse(0, body)
        if doc["reason"]:
            return None
        raw = json.loads(body)
        price, date = raw.get("price"), raw.get("release_date")
        return (doc["game_id"], doc["title"], doc["developer"], doc["publisher"], doc["tags"],
                date if isinstance(date, str) else None, float(price) if isinstance(price, int | float) and price is not True else None)

    want = Counter(repr(typed(body)) for body in bodies if typed(body))
    parsed = parse_lines(read_json_lines(spark, str(tmp_path / "export")))
    assert Counter(repr(tuple(row)) for row in exported_games(parsed).collect()) == want
    bad = Counter(body for body in bodies if not typed(body))
    assert Counter(row.body for row in rejected_lines(parsed).collect()) == bad
    assert Counter(repr(tuple(row)) for row in runs.load_export(spark, str(tmp_path / "export")).collect()) == want
