"""Command-line entry point for the streaming jobs.

    python -m tagtally <job> --source DIR --checkpoint DIR [sinks] [--trigger 500ms|available-now]

Jobs:

* ``tag-counts``       word totals and latest-period counts into two word stores
* ``developer-tags``   (developer, tag) totals into the developer store, with a quarantine
* ``publisher-tags``   (publisher, tag) totals into the publisher store, with a quarantine
* ``preview``          stateless per-batch word counts, first ten words of each batch
* ``developer-history`` a snapshot of all (developer, tag) totals after every batch
* ``ingest``           raw JSON export lines to typed documents and a quarantine

Sinks are folders; a store folder may be seeded from an existing Parquet store
with ``--seed``.  With ``--trigger available-now`` the job drains its source
and exits; with an interval it keeps polling for new files until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from tagtally.plans import stores
from tagtally.session import build_session
from tagtally.sinks.versioned import COMPACT_EVERY, ChangelogTable, EpochLog
from tagtally.sources.tables import read_pair_store, read_word_store
from tagtally.streaming import jobs


def parse_trigger(text: str) -> dict:
    if text in ("available-now", "availableNow", "once"):
        return jobs.AVAILABLE_NOW
    units = {"ms": "milliseconds", "s": "seconds", "min": "minutes"}
    for suffix, unit in sorted(units.items(), key=lambda kv: -len(kv[0])):
        if text.endswith(suffix) and text[: -len(suffix)].strip().isdigit():
            return {"processingTime": f"{text[: -len(suffix)].strip()} {unit}"}
    return {"processingTime": text}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["tag-counts", "developer-tags", "publisher-tags", "preview",
                                        "developer-history", "ingest"])
    parser.add_argument("--source", required=True, help="folder (or file) of Parquet input")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    parser.add_argument("--trigger", default="500ms", help="interval such as 500ms, 5s, or available-now")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--max-bytes-per-trigger", type=int, default=None)
    parser.add_argument("--store", help="store folder (totals, or the typed documents for ingest)")
    parser.add_argument("--period-store", help="latest-period word store folder (tag-counts)")
    parser.add_argument("--quarantine", help="quarantine folder")
    parser.add_argument("--seed", help="existing Parquet store to start the store from")
    parser.add_argument("--period-seed", help="existing Parquet period store (tag-counts)")
    parser.add_argument("--output", help="output folder (preview, developer-history)")
    return parser


def _require(args, *names):
    missing = [n for n in names if getattr(args, n.replace("-", "_")) is None]
    if missing:
        raise SystemExit(f"{args.job} needs --{', --'.join(missing)}")


def start(spark, args) -> list:
    source = jobs.Source(args.source, args.max_files_per_trigger, args.max_bytes_per_trigger)
    trigger = parse_trigger(args.trigger)
    if args.job == "tag-counts":
        _require(args, "store", "period-store")
        seed = None
        if args.seed:
            seed = read_word_store(spark, args.seed).select("word", F.col("count").cast("bigint").alias("count"))
        period_seed = None
        if args.period_seed:
            period_seed = read_word_store(spark, args.period_seed).select(
                "word", F.lit(None).cast("bigint").alias("batch_id"), F.col("count").cast("bigint").alias("count")
            )
        totals = ChangelogTable(spark, args.store, stores.WORD_COUNTS, ["word"], seed)
        period = ChangelogTable(spark, args.period_store, jobs.PERIOD, ["word"], period_seed)
        return jobs.tag_counts_job(spark, source, totals, period, args.checkpoint, trigger)
    if args.job in ("developer-tags", "publisher-tags"):
        _require(args, "store", "quarantine")
        entity = args.job.split("-")[0]
        seed = None
        if args.seed:
            raw = read_pair_store(spark, args.seed)
            if entity == "developer":
                seed = stores.repair_developer_tag_store(raw).select("developer", "tag", "count")
            else:
                seed = raw.select("publisher", "tag", F.col("count").cast("bigint").alias("count"))
        store = ChangelogTable(spark, args.store, stores.pair_counts_schema(entity), [entity, "tag"], seed)
        quarantine = EpochLog(spark, args.quarantine, jobs.REJECTED, COMPACT_EVERY)
        return jobs.pair_counts_job(spark, source, entity, store, quarantine, args.checkpoint, trigger)
    if args.job == "preview":
        _require(args, "output")
        log = EpochLog(spark, args.output, jobs.BATCH_WORDS, COMPACT_EVERY)
        return jobs.preview_job(spark, source, log, args.checkpoint, trigger)
    if args.job == "developer-history":
        _require(args, "output", "store")
        return jobs.pair_history_job(spark, source, "developer", args.output, args.store, args.checkpoint, trigger)
    _require(args, "store", "quarantine")
    accepted = jobs.typed_docs_log(spark, args.store)
    quarantine = EpochLog(spark, args.quarantine, jobs.QUARANTINE, COMPACT_EVERY)
    return jobs.ingest_game_docs_job(spark, source, accepted, quarantine, args.checkpoint, trigger)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(f"tagtally-{args.job}")
    queries = start(spark, args)
    jobs.wait(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
