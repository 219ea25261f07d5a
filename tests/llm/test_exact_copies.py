import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.exact_copies import equal_texts, join_split, named, text_identities


def plain_groups(rows):
    """The expected result, from (id, text) with ids that are not null."""
    normal = [re.sub(r"[ \t-\r]+", " ", t or "") for _, t in rows]
    keep, size = {}, Counter(normal)
    for (i, _), t in zip(rows, normal):
        keep[t] = min(i, keep.get(t, i))
    seen, out = set(), []
    for (i, _), t in zip(rows, normal):
        out.append((i, keep[t], size[t], i == keep[t] and t not in seen, hashlib.sha256(t.encode()).hexdigest()))
        seen |= {t} if i == keep[t] else set()
    return Counter(out)


@pytest.mark.parametrize("block_bytes", [3, 4096])
def test_groups_match_brute_force(spark, block_bytes):
    texts = [None, "", " ", "\n\t", "a", "a ", " a", "a  b", "a\x0bb", "a b", "a\xa0b", "é é", "e e", "abcabcabc", "abcabc", "abcabcab",
             "xyzabc", "abcxyz", "abcxyzabcxyz", "abcxyz" * 50, "abcxyz" * 50 + "a", "abcxyz" * 49 + "abcxyZ", "b" * 20_000, "b" * 19_999]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts + texts[::2] + texts[:5])]
    rows += [(3, "a b"), (3, "a b"), (3, "another text of the same id")]
    # Columns that clash with internal names must not disturb the result.
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "doc_id long, text string, doc string, name int, identity string")
    assert Counter(map(tuple, equal_texts(docs, block_bytes=block_bytes).collect())) == plain_groups(rows)


def test_identities_need_no_checksum(spark):
    docs = spark.createDataFrame([(1, "aabb"), (2, "bbaa"), (3, "aabb"), (4, "aabbaabb")], "doc long, text string")
    found = {r.doc: r.identity for r in text_identities(docs, block_bytes=2).collect()}
    assert found[1] == found[3] and len(set(found.values())) == 3


def test_hot_keys_are_split_without_loss(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc"), F.when(F.col("id") < 900, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"))
    values = rows.select("key").distinct().withColumn("value", F.length("key"))
    joined = join_split(rows, values, "key", share_rows=100)
    assert joined.columns == ["key", "doc", "value"]
    assert joined.count() == 1000 == joined.select("doc").distinct().count()
    names = named(rows.withColumn("was", F.col("key")), "key", share_rows=100).groupBy("was").agg(F.min("name").alias("a"), F.max("name").alias("b"))
    assert names.count() == 101 == names.where("a = b").select("a").distinct().count()


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in equal_texts(docs).collect())
    assert got == {(None, 5, 2, False): 1, (5, 5, 2, True): 1, (None, None, 2, True): 1, (None, None, 2, False): 1}
    assert equal_texts(docs.limit(0)).count() == 0
