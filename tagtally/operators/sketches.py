"""Approximate answers in bounded memory.

* Frequent words: ``approx_top_k`` keeps a frequent-items sketch of at most
  ``tracked`` counters per aggregation buffer; sketches merge across
  partitions, so memory stays bounded however many rows or distinct words
  there are.  Its error is a small multiple of N / tracked (N = occurrences).
* Distinct publishers per tag: a HyperLogLog sketch (``hll_sketch_agg``) with
  2^lg_k buckets; its relative standard error is about 1.04 / sqrt(2^lg_k)
  (0.8 % at lg_k = 14).  Sketches of tags with few publishers stay in a
  compact sparse form, and sketches merge across partitions, so a tag on a
  large share of the rows costs one sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.operators.pairs import entity_tag_pairs
from tagtally.operators.words import tag_words


def approx_top_words(games: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """(word, count): up to k frequent words with estimated counts, highest first."""
    sketch = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    top = tag_words(games).agg(sketch.alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.orderBy("pos").select(
        F.col("item.item").alias("word"), F.col("item.count").cast("bigint").alias("count")
    )


def approx_distinct_entities_per_tag(games: DataFrame, entity: str = "publisher", lg_k: int = 14) -> DataFrame:
    """(tag, <entity>s): estimated distinct entity names paired with each non-null tag."""
    pairs = entity_tag_pairs(games, entity).where(F.col("tag").isNotNull())
    sketch = F.hll_sketch_agg(F.col(entity), lg_k)
    return pairs.groupBy("tag").agg(F.hll_sketch_estimate(sketch).cast("double").alias(f"{entity}s"))
