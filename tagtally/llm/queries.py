"""The text operators over the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import (
    chat,
    decontaminate,
    exact_dedup,
    jaccard_join,
    personal_data,
    pieces,
    shards,
    simhash_trie,
    toxicity,
    url_rules,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page; rules are mined from the quality labels of pages."""
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    labelled = pages.select("page_id", "url").join(labels.withColumnRenamed("doc_id", "page_id"), "page_id")
    rules = url_rules.mine_rules(labelled.select("url", (F.col("quality") == 0).alias("unwanted")))
    return url_rules.judge(pages.select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_confidence"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85 percent or more."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its place."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a reproducibly sampled sequence of vocabulary pieces."""
    return pieces.encode(table(spark, folder, "documents"))


def severity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.train(docs, table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return shards.assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_dedup.deduplicate(table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in four bits or fewer."""
    return simhash_trie.near_duplicates(table(spark, folder, "documents"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the format itself.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (all text under the loss mask), and
    formatted_chars.
    """
    import pyarrow as pa

    from tagtally.llm.common import per_row

    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def one(conv_id, text, mask):
        if text is None:
            return [(conv_id, None, None, None, None, None)]
        turns = chat.read_back(text)
        spelled = "".join(f"{role}\n{said}\n" for role, said in turns)
        loss = "".join(chat.unescape(text[start:end]) for start, end in zip(mask[::2], mask[1::2], strict=True))
        digest = [hashlib.sha256(part.encode()).hexdigest() for part in (spelled, loss)]
        return [(conv_id, len(turns), digest[0], len(loss), digest[1], len(text))]

    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        per_row(schema, one),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
