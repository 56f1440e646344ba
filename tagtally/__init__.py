"""tagtally: tag analytics over game catalogs on Spark.

The library counts the tags of a game catalog -- as words cut from a cleaned
tag line, as whole tags, and as (developer, tag) or (publisher, tag) pairs --
over a table or incrementally over a stream, and keeps the results in keyed
stores that can be rewritten idempotently.

Layout:

* ``sources``   -- fixed-schema readers for the catalog tables and the raw JSON export.
* ``functions`` -- column expressions: tag lines, words, blank/malformed guards.
* ``operators`` -- DataFrame operators: expansions, counts, history, rankings, sketches.
* ``sinks``     -- keyed upserts and versioned, atomically published store snapshots.
* ``plans``     -- end-to-end batch jobs over a catalog folder.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
