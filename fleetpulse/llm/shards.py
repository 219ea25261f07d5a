"""Reproducible shuffle of a table into shards.

Rows get gapless global numbers, a keyed Feistel network permutes the
numbers, and the permuted number alone gives a row's shard and its slot in
the shard.  Nothing is sorted by a random key and no shard sizes have to be
counted: anyone who knows the row count and the key can compute where row
``i`` lies, and which row lies in a given slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import mix
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, key: int, inverse: bool = False) -> np.ndarray:
    """Map row numbers below ``total`` one to one onto the same range.

    The network permutes the smallest even-width binary range that holds
    ``total``; a number that falls outside is sent through again until it
    lands inside (cycle walking), which keeps the map one to one and takes
    four passes at most on average.
    """
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            if inverse:
                left, right = right ^ (mix(left, key + ROUNDS - 1 - i) & mask), left
            else:
                left, right = right, left ^ (mix(right, key + i) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number``, gapless from 0 in the order of ``order``, without a single-task sort.

    Rows are range-partitioned and written once with their place in their
    partition; the partitions' offsets then come from one row per partition.
    Rows equal in ``order`` are numbered in no particular order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        ),
        "numbered",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per partition of the sort, so its size is bounded by the partition count.
    return placed.join(F.broadcast(offsets), on="_part").select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias("row_number")
    )


def shuffled_shards(df: DataFrame, order: list[str], shards: int, key: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards differ by at most one row.  The result depends only on the rows'
    rank in ``order``, the row count and ``key``, so list enough columns in
    ``order`` to tell rows apart; equal rows may swap places.  Nulls sort
    first.  All columns are kept; they must not be named ``row_number``,
    ``shard`` or ``slot``.  An empty table gives no rows.
    """
    taken = {"row_number", "shard", "slot", "_part", "_place"} & set(df.columns)
    if taken:
        raise ValueError(f"rename these columns first: {', '.join(sorted(taken))}")
    rows = numbered(df, order)
    total = rows.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    return (
        rows.withColumn("slot", position("row_number"))
        .withColumn("shard", F.pmod("slot", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("slot") / F.lit(shards)).cast("long"))
        .drop("row_number")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Where each row of the ``documents`` table goes, with its size and checksum.

    ``size`` is the text's UTF-8 length plus one; a null text counts as none.
    Shards are equal in rows, and rows are told apart by id, checksum and size.
    """
    text = F.col("text")
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shuffled_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
