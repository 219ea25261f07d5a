"""Find documents that contain benchmark texts, also with their passages reordered.

Documents and benchmark items that share a run of ``MIN_MATCH`` words are
joined on the runs' hashes.  For each pair, greedy string tiling then marks
the longest common stretch of words that no earlier tile covers, again and
again; running Karp-Rabin hashes find the stretches.  An item counts as
leaked when the tiles cover enough of its words, in whatever order they
stand in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.words import chunks, hash_words, running_hashes
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: Shortest common run of words that can be a tile.
MIN_MATCH = 5
#: Share of an item's words that the tiles must cover.
COVERAGE = 0.6
#: Characters of benchmark text that travel to every task at once; a larger benchmark is searched in slices.
SLICE_CHARS = 16_000_000


def _starts(words: np.ndarray, length: int, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hashes of all ``length``-word stretches without a marked word, and where they start."""
    taken = np.concatenate(([0], np.cumsum(~free)))
    at = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
    return running_hashes(words, length)[at], at


def tiles(document: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-hash sequences: ``(document start, item start, length)``.

    Tiles do not overlap in either sequence.  The longest possible match is
    found by bisection, since a common stretch contains all shorter ones;
    all matches of that length are marked before shorter ones are tried.
    """
    free_doc, free_item = np.ones(len(document), bool), np.ones(len(item), bool)
    found: list[tuple[int, int, int]] = []
    longest = min(len(document), len(item))
    while longest >= min_match:
        low, high, best = min_match, longest, None
        while low <= high:
            length = (low + high) // 2
            ours, our_at = _starts(document, length, free_doc)
            theirs, their_at = _starts(item, length, free_item)
            common = np.isin(theirs, ours)
            if common.any():
                best, low = (length, ours, our_at, theirs[common], their_at[common]), length + 1
            else:
                high = length - 1
        if best is None:
            break
        longest, ours, our_at, theirs, their_at = best
        order = np.argsort(ours, kind="stable")
        ours, our_at = ours[order], our_at[order]
        for value, j in zip(theirs, their_at):
            if not free_item[j : j + longest].all():
                continue
            for i in our_at[np.searchsorted(ours, value) : np.searchsorted(ours, value, "right")]:
                same = (document[i : i + longest] == item[j : j + longest]).all()
                if same and free_doc[i : i + longest].all():
                    free_doc[i : i + longest] = free_item[j : j + longest] = False
                    found.append((int(i), int(j), longest))
                    break
    return found


def _seeds(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted run hashes of all items, and the position of the item that each belongs to."""
    runs = [running_hashes(words, MIN_MATCH) for words in items]
    owner = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    seeds = np.concatenate([np.zeros(0, np.uint64), *runs])
    order = np.argsort(seeds, kind="stable")
    return seeds[order], owner[order]


def _sharing(texts: pd.Series, seeds: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts that share a run with any item: ``(row, word hashes, items)``."""
    for part in chunks(texts):
        words = hash_words(texts.iloc[part])
        runs = running_hashes(words.hashes, MIN_MATCH)
        low = np.searchsorted(seeds, runs)
        hits = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == runs)
        row = np.searchsorted(words.first, hits, "right") - 1
        inside = hits + MIN_MATCH <= words.first[row + 1]
        hits, row = hits[inside], row[inside]
        for r in np.unique(row):
            own = np.unique(runs[hits[row == r]])
            spans = zip(np.searchsorted(seeds, own), np.searchsorted(seeds, own, "right"))
            yield part.start + r, words.of(r), np.unique(np.concatenate([owner[a:b] for a, b in spans]))


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    coverage: float = COVERAGE,
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """Documents that contain benchmark items: ``id_col, item_col, covered_words, tiles, coverage``.

    One row for each document row and item that it covers by at least
    ``coverage``; clean documents have no row.  Null texts have no words, and
    items of fewer than ``MIN_MATCH`` words cannot be told from chance and
    are never reported.  Whole texts are searched.  The benchmark is sent to
    the tasks in slices of about ``slice_chars`` characters, with one pass
    over the documents for each.
    """
    spark = docs.sparkSession
    items = stored(
        benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null"),
        "benchmark",
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, -(-chars // slice_chars))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    types = [df.schema[0].dataType.simpleString() for df in (texts, items)]
    schema = f"id {types[0]}, item {types[1]}, covered_words int, tiles int, coverage double"

    def search(shared) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, wanted, seeds, owner = shared.value
            for batch in batches:
                found = []
                for row, words, candidates in _sharing(batch["text"], seeds, owner) if len(seeds) else ():
                    for i in candidates:
                        parts = tiles(words, wanted[i])
                        covered = sum(n for _, _, n in parts)
                        if covered >= coverage * len(wanted[i]):
                            share = covered / len(wanted[i])
                            found.append((batch["id"].iloc[row], names[i], covered, len(parts), share))
                yield pd.DataFrame(found, columns=["id", "item", "covered_words", "tiles", "coverage"])

        return texts.mapInPandas(run, schema)

    results = []
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).collect()
        words = hash_words([r.text for r in part])
        wanted = [words.of(i) for i in range(len(part))]
        results.append(search(spark.sparkContext.broadcast(([r.item for r in part], wanted, *_seeds(wanted)))))
    return reduce(DataFrame.unionByName, results).withColumnsRenamed({"id": id_col, "item": item_col})


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the ``documents`` table that contain items of the ``benchmark`` table."""
    return leaks(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark")))
