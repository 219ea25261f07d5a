"""Documents with equal texts, found by naming blocks.

Every text is cut into blocks of a fixed size.  The blocks are sorted
and numbered, so that equal blocks have equal names and different
blocks never do.  Then neighbouring names are paired and the pairs named in
the same way, again and again, until one name is left for each document.
Two documents have the same last name exactly if their texts are equal: no
checksum is trusted.

Texts are shuffled once, as blocks; all later steps move whole numbers only.
Blocks or names that very many rows share are split: each part is named by
itself, and the names of the parts are made one afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: Bytes of text that get one name at first.
BLOCK_BYTES = 4_096
#: Rows with one key that a task joins, about; more are split.
SHARE_ROWS = 50_000
#: Values are dealt to this many buckets by hash and numbered within each; a name holds both numbers.
BUCKETS = 1 << 31


def one_space(text: Column) -> Column:
    """A text with each run of ASCII white space replaced by one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _busy(rows: DataFrame, key: str, share_rows: int) -> DataFrame:
    """Hashes of the keys with more than ``share_rows`` rows, and the parts to split them into."""
    counts = rows.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each share_rows rows.  A chance meeting of two hashes only splits one key too many.
    return counts.where(F.col("n") > share_rows).select("_hash", F.ceil(F.col("n") / share_rows).cast("int").alias("_parts"))


def _parted(rows: DataFrame, key: str, share_rows: int, busy: DataFrame | None = None) -> DataFrame:
    """Add ``_parts``, how many parts the rows with this key are split into, and ``_part``, the row's own."""
    busy = _busy(rows, key, share_rows) if busy is None else busy
    known = rows.withColumn("_hash", F.xxhash64(key)).join(F.broadcast(busy), "_hash", "left").drop("_hash")
    return known.withColumn("_parts", F.coalesce("_parts", F.lit(1))).withColumn("_part", F.pmod(F.xxhash64("doc"), F.col("_parts")).cast("int"))


def join_split(rows: DataFrame, values: DataFrame, key: str, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Inner join of many ``rows`` with the one row of ``values`` for their ``key``, hot keys split over tasks.

    ``rows`` needs a column ``doc`` besides, by which hot keys are split.
    """
    busy = _busy(rows, key, share_rows)
    left = _parted(rows, key, share_rows, busy).drop("_parts")
    every = values.withColumn("_hash", F.xxhash64(key)).join(F.broadcast(busy), "_hash", "left").drop("_hash")
    right = every.withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return left.join(right, [key, "_part"]).drop("_part")


def named(rows: DataFrame, key: str, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Replace the column ``key`` by ``name``: one whole number for each distinct value.

    ``rows`` needs a column ``doc`` besides, by which hot keys are split.
    """
    parted = _parted(rows, key, share_rows).withColumn("_bucket", F.pmod(F.xxhash64(key, "_part"), F.lit(BUCKETS)))
    order = Window.partitionBy("_bucket").orderBy(key)
    first_of_split = (F.col("_parts") > 1) & ~F.lag(key).over(order).eqNullSafe(F.col(key))
    found = stored(
        parted.withColumns({
            "name": F.col("_bucket") * (1 << 32) + F.dense_rank().over(order),
            "_split": F.when(first_of_split, F.col(key)),
        }).drop(key, "_part", "_parts", "_bucket"),
        "names",
    )
    # Each part of a split key was named by itself; the smallest name stands for all.
    parts = found.where("_split is not null").select("_split", "name").distinct()
    one = parts.groupBy("_split").agg(F.min("name").alias("_one"))
    renamed = parts.join(one, "_split").where("name != _one").select("name", "_one")  # few, as busy keys are
    return found.drop("_split").join(F.broadcast(renamed), "name", "left").withColumn("name", F.coalesce("_one", "name")).drop("_one")


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Name the texts of rows ``doc, text``: returns ``doc, identity``, equal for equal texts only.

    ``doc`` tells texts apart, so one value of it must not stand for two
    different texts; its repeats give one row.
    """
    content = docs.select("doc", F.col("text").cast("binary").alias("content"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(block_bytes))
    blocks = content.select(
        "doc", F.posexplode(F.transform(starts, lambda at: F.substring("content", at + 1, F.lit(block_bytes)))).alias("at", "block"),
        (F.floor((F.octet_length("content") - 1) / block_bytes) + 1).alias("left"),
    )
    rows = named(blocks, "block")
    finished, level = [], 0
    while True:
        # Names of one level are compared only with each other.
        finished.append(rows.where("left <= 1").select("doc", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        rows = rows.where("left > 1")
        if rows.isEmpty():
            break
        second = F.col("at") % 2 == 1
        pairs = rows.groupBy("doc", F.floor(F.col("at") / 2).alias("at"), F.ceil(F.col("left") / 2).alias("left")).agg(
            F.struct(F.max(F.when(~second, F.col("name"))).alias("a"), F.max(F.when(second, F.col("name"))).alias("b")).alias("pair")
        )
        rows, level = named(stored(pairs, "name-pairs"), "pair"), level + 1
    found = finished[0]
    for more in finished[1:]:
        found = found.unionByName(more)
    return found.distinct()


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows whose texts are equal but for the amount of white space, and choose the one to keep.

    Returns one row per input row: ``id_col, keep_id, group_size, kept,
    text_sha256``.  The row with the smallest id of a group is kept; of
    repeated rows with that id, one.  Null texts count as empty.  A row
    without an id is kept only if its whole group has none.  An empty table
    gives no rows; other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("text"))
    # Rows that repeat an id with another text are documents of their own.
    texts = texts.select("id", F.struct("id", F.sha2("text", 256).alias("sum")).alias("doc"), "text")
    rows = join_split(
        texts.groupBy("doc").agg(F.count(F.lit(1)).alias("copies")).withColumn("key", F.col("doc")),
        text_identities(texts.select("doc", "text"), block_bytes).withColumnRenamed("doc", "key"),
        "key",
    ).drop("key")
    rows = stored(rows, "identities")
    groups = rows.groupBy("identity").agg(F.min("doc.id").alias("keep_id"), F.sum("copies").alias("group_size"))
    each = join_split(rows, groups, "identity").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select(
        F.col("doc.id").alias(id_col), "keep_id", "group_size",
        (F.col("doc.id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("doc.sum").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return equal_texts(spark.read.parquet(table_path(root, "documents")))
