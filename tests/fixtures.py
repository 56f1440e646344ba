"""Small catalogs built by the tests, and staging of them as stream files."""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime, timedelta
from pathlib import Path

from tagtally import schemas

T0 = datetime(2026, 3, 2)

# Nine hand-made documents in three batches; the expected counts below were
# worked out by hand from the counting rules.
GOLDEN = [
    (1, 0, ["Acme"], ["Orbit"], ["Action", "Free to Play"]),
    (2, 0, ["Acme", "Birch"], ["Orbit", "Pine"], ["Action", "Indie"]),
    (3, 0, ["Birch", ""], ["Pine"], ["Indie"]),
    (4, 1, ["Cedar"], ["", "Pine"], ["Documentary"]),
    (5, 1, [], ["Orbit"], ["Action", "Action"]),
    (6, 1, [""], ["Quill"], ["Puzzle"]),
    (7, 1, ["Acme"], [], []),
    (8, 2, ["Cedar"], ["Quill"], ["", "1,000 Cuts", ""]),
    (9, 2, ["Birch"], ["Quill"], ["Indie", None]),
]

GOLDEN_WORD_TOTALS = {
    "Action": 4, "Indie": 3, "Free": 1, "to": 1, "Play": 1, "ary": 1, "Puzzle": 1,
    "": 1, "1000": 1, "Cuts": 1, "null": 1,
}
GOLDEN_LATEST_PERIOD = {
    "Action": (1, 2), "Indie": (2, 1), "Free": (0, 1), "to": (0, 1), "Play": (0, 1),
    "ary": (1, 1), "Puzzle": (1, 1), "": (2, 1), "1000": (2, 1), "Cuts": (2, 1), "null": (2, 1),
}
GOLDEN_DEVELOPER_TOTALS = {
    ("Acme", "Action"): 2, ("Acme", "Free to Play"): 1, ("Acme", "Indie"): 1,
    ("Birch", "Action"): 1, ("Birch", "Indie"): 2, ("Birch", None): 1,
    ("Cedar", "Documentary"): 1, ("Cedar", ""): 2, ("Cedar", "1,000 Cuts"): 1,
}
GOLDEN_PUBLISHER_TOTALS = {
    ("Orbit", "Action"): 4, ("Orbit", "Free to Play"): 1, ("Orbit", "Indie"): 1,
    ("Pine", "Action"): 1, ("Pine", "Indie"): 1, ("Pine", "Documentary"): 1,
    ("Quill", ""): 2, ("Quill", "1,000 Cuts"): 1, ("Quill", "Indie"): 1, ("Quill", None): 1,
}


def games_rows(docs):
    """Full games rows from (game_id, batch_id, developer, publisher, tags)."""
    rows = []
    for game_id, batch_id, developer, publisher, tags in docs:
        arrived = T0 + timedelta(minutes=5 * batch_id, seconds=game_id)
        rows.append((game_id, f"Game {game_id}", developer, publisher, tags, "", 0.0, batch_id, arrived, arrived))
    return rows


def golden_games(spark):
    return spark.createDataFrame(games_rows(GOLDEN), schemas.GAMES)


def stage_files(spark, df, folder: Path, groups: list[list[int]], column: str = "batch_id") -> list[Path]:
    """Write the rows of each group of ``column`` values as one file, in order.

    Files get rising modification times so a file stream picks them up in
    the order given.  Returns the file paths.
    """
    folder.mkdir(parents=True, exist_ok=True)
    scratch = folder.parent / f"{folder.name}-scratch"
    paths = []
    start = time.time() - 10_000
    for i, group in enumerate(groups):
        out = scratch / str(i)
        part_rows = df.where(df[column].isin(group))
        if column.startswith("_"):
            part_rows = part_rows.drop(column)
        part_rows.coalesce(1).write.parquet(str(out))
        (part,) = [p for p in out.iterdir() if p.suffix == ".parquet"]
        target = folder / f"part-{i:05d}.parquet"
        shutil.move(str(part), target)
        os.utime(target, (start + i, start + i))
        paths.append(target)
    return paths


def add_file(spark, df, folder: Path, name: str) -> Path:
    """Add ``df`` as one new file to a stream folder, newer than the others."""
    scratch = folder.parent / f"{folder.name}-scratch-{name}"
    df.coalesce(1).write.parquet(str(scratch))
    (part,) = [p for p in scratch.iterdir() if p.suffix == ".parquet"]
    target = folder / f"{name}.parquet"
    shutil.move(str(part), target)
    return target
