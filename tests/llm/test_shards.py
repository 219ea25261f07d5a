import zlib
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse.llm.shards import document_shards, permute, shuffled_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(total):
    numbers = np.arange(total)
    out = permute(numbers, total, key=3)
    assert sorted(out) == list(range(total))
    assert (permute(out, total, key=3, inverse=True) == numbers).all()


def test_permutation_shuffles():
    out = permute(np.arange(10_000), 10_000, key=1)
    assert abs(np.corrcoef(np.arange(10_000), out)[0, 1]) < 0.05
    assert (out != permute(np.arange(10_000), 10_000, key=2)).mean() > 0.99


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(i % 70, f"t{i}" if i % 9 else None, i) for i in range(203)] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "id long, text string, part int")
    got = shuffled_shards(df, ["id", "text", "part"], 4).collect()
    assert sorted((r.id or -1, r.text or "", r.part or -1) for r in got) == sorted(
        (a or -1, b or "", c or -1) for a, b, c in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [51, 51, 51, 52]
    again = shuffled_shards(df.repartition(5), ["id", "text", "part"], 4).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_clashing_names_and_empty_tables(spark):
    assert shuffled_shards(spark.createDataFrame([], "id long"), ["id"], 3).count() == 0
    with pytest.raises(ValueError):
        shuffled_shards(spark.createDataFrame([(1, 2)], "id long, slot int"), ["id"], 3)


def test_document_digests(spark, tmp_path):
    rows = [(1, "é a"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r["size"], r.text_crc32) for r in document_shards(spark, str(tmp_path)).collect()}
    assert got == {1: (5, zlib.crc32("é a".encode())), 2: (1, 0), 3: (1, 0)}
