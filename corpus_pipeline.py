"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask, tokenise.

Each stage takes ``(spark, docs, root)``: the documents that the stages
before it kept, and the folder that holds the other tables.  All stages but
the last return the columns of ``documents``.

Null and empty texts are judged like any other: by their layout and origin
in the quality stage, and as copies of each other in the near-duplicate
stage, which leaves one of them.  That stage also leaves one row of repeated
rows.  Later stages keep null texts null and give them no tokens.  Documents
without a language or source form groups of their own.  Empty tables pass
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bpe, contamination, personal_data, quality, simhash
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return quality.good_documents(docs, labels).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest id; texts without words are one group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain benchmark texts."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    leaked = contamination.leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(stored(leaked, "leaked"), on="doc_id", how="left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by the names of their kinds."""
    found = personal_data.find_spans(docs, personal_data.fit(docs), spans_col="_spans")
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and keep the ids beside the documents' origin."""
    encoded = bpe.encode(docs, bpe.read_vocabulary())
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each stage's result before the next starts."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
