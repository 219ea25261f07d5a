"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint whose bits are the majority of its
shingles' hash bits.  Fingerprints that differ in few bits are found by the
pigeonhole principle: of ``max_bits + 3`` blocks of bits, a close pair shares
at least three, so distinct fingerprints meet in buckets keyed by three
blocks (27 bits or so, which keeps chance meetings rare in large corpora)
and only there their Hamming distance is checked.

Exact copies collapse to one fingerprint before anything else.  A bucket
returns the links of a spanning forest instead of all its close pairs, and a
bucket with very many fingerprints is compared in parts, each pair of parts
in a task of its own, so neither copies nor near copies grow quadratically
into rows or into one task.  Tables that grow with the corpus meet in
sort-merge joins, so none of them gathers in the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.graph import connected_components
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one go; more are split into parts.
PART_ROWS = 8_192
#: Bucket rows that one task compares, as long as parts allow.
TASK_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text; 0 if it has no words.

    A-Z are lower-cased and words are split at ASCII white space.  A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k : k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of which at least one covers only equal bits of any pair within ``max_bits``."""
    blocks = max_bits + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, 3)]


def spanning_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the position of its root: rows of a group linked within ``max_bits`` share one.

    ``groups`` is sorted.  Rows are compared with the row 1, 2, 3, ... places
    further on, for all groups at once; links inside one tree are not kept.
    """
    root = np.arange(len(prints))
    at, step = root, 1
    while True:
        at = at[at < len(prints) - step]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            return root
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a, b = near, near + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1


def close_links(prints: DataFrame, max_bits: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``left, right`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``print`` with an id ``first``.  Not
    every close pair is returned, but every close pair is connected.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keys = prints.select(
        "print",
        "first",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"),
    )
    shared = keys.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Part i of a large bucket meets every part j in the task of {i, j}.
    parts = F.ceil(F.col("n") / F.lit(part_rows))
    own = F.pmod(F.xxhash64("print"), parts)
    meeting = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.least(own, j) * parts + F.greatest(own, j))
    buckets = stored(
        keys.join(shared.hint("merge"), on=["mask", "bits"])
        .select("print", "first", "mask", "bits", F.explode(meeting).alias("pair"))
        .select("print", "first", F.xxhash64("mask", "bits", "pair").alias("bucket")),
        "simhash-buckets",
    )
    tasks = max(1, buckets.count() // TASK_ROWS)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "print"])
        ids = rows["first"].to_numpy()
        root = spanning_links(rows["bucket"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"left": ids[linked], "right": ids[root[linked]]}).drop_duplicates()

    id_type = prints.schema["first"].dataType.simpleString()
    return buckets.groupBy(F.pmod("bucket", F.lit(tasks))).applyInPandas(link, f"left {id_type}, right {id_type}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``id_col, fingerprint, component_id``, with
    the fingerprint as 16 hex digits and the smallest id of the group.  Null,
    empty and blank texts have fingerprint zero and are linked like any
    other; repeated rows are kept; an empty table gives no rows.  Ids must
    not be null.  Other input columns are ignored, whatever their names.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print")
        ),
        "simhash",
    )
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "simhash-distinct")
    groups = connected_components(close_links(prints, max_bits), "left", "right")
    resolved = prints.join(groups.hint("merge"), F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return rows.join(resolved.hint("merge"), on="print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row with its smallest id stays.

    Groups are those of :func:`near_duplicates`.  All texts without words
    form one group.  Where an id repeats, each of its rows is judged by its
    own text.
    """
    found = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_bits), "simhash-groups")
    ids = found.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first"))
    settled = stored(ids.where((F.col("n") > 1) | (F.col("first") != F.col(id_col))), "simhash-others")
    kept = docs.join(settled, on=id_col, how="left_anti").select(docs.columns)
    repeated = settled.where("n > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    own_print = F.lower(F.lpad(F.hex(fingerprint_column(F.col(text_col), shingle_words)), 16, "0"))
    first = found.where(F.col(id_col) == F.col("component_id")).select(id_col, F.col("fingerprint").alias("_print")).distinct()
    rows = docs.join(repeated, on=id_col, how="left_semi").withColumn("_print", own_print)
    return kept.unionByName(rows.join(first, on=[id_col, "_print"]).dropDuplicates([id_col]).select(docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
