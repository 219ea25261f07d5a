"""Spelling variants: words that differ in one letter from a far more frequent one.

Comparing all words with each other is out of the question, and so is
writing down every word that one edit can make.  So letters are first hashed
to a few symbols.  One edit of a word is at most one edit of its reduced
form, and a reduced form has few neighbours: every word lists them all, and
meets the words whose reduced form is among them.  Only there are the
original words compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import mix
from fleetpulse.session import stored

#: A word: Latin letters with and without accents, as they stand in Unicode's first 256 characters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
#: Words need this many letters and occurrences, and a form must be this many times as frequent as its variant.
LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 6, 5, 5
#: Symbols that letters are reduced to.
SYMBOLS = 4
#: Neighbours of reduced words that are made in one go.
NEIGHBOURS_AT_ONCE = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def letter_codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length: a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64).reshape(len(words), -1)


def reduced(codes: np.ndarray) -> np.ndarray:
    """The symbol, 1 to ``SYMBOLS``, of each letter; the seed gives frequent letters different symbols."""
    return mix(codes, 6) % np.uint64(SYMBOLS) + np.uint64(1)


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """One hash for each row of symbols."""
    return (symbols * _powers(_BASE, symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of everything that at most one edit makes of each row of symbols, in arrays with a row for each.

    Every neighbour's hash follows from the sums before and after the edited
    place, so a long word costs no more for each neighbour than a short one.
    """
    count, length = symbols.shape
    power = _powers(_BASE, length + 1)
    ends = np.cumsum(symbols * power[:length], axis=1, dtype=np.uint64)
    total = ends[:, -1:]
    before = np.concatenate((np.zeros((count, 1), np.uint64), ends), axis=1)  # sum up to each place
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    width = max(1, NEIGHBOURS_AT_ONCE // (count * (2 * SYMBOLS + 1)))
    for start in range(0, length + 1, width):
        at = slice(start, min(start + width, length + 1))
        new = (every * power[at, None])[None]
        inserted = (before[:, at] + (total - before[:, at]) * np.uint64(_BASE))[:, :, None] + new
        at = slice(start, min(start + width, length))
        deleted = before[:, at] + (total - ends[:, at]) * np.uint64(_INVERSE)
        # Replacing a symbol by itself gives the reduced word as it is.
        replaced = (total - symbols[:, at] * power[at])[:, :, None] + new[:, : at.stop - at.start]
        yield np.concatenate([deleted, inserted.reshape(count, -1), replaced.reshape(count, -1)], axis=1)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word, n``; only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(WORD_PATTERN), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word")).where(F.length("word") >= LEAST_LETTERS)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``id, near_id`` of words one inserted, deleted or replaced letter apart, both ways round.

    ``words`` holds distinct words: ``id`` (long), ``word``.
    """

    def by_length(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, rows in batch.groupby(batch["word"].str.len()):
            for start in range(0, len(rows), 2_000):
                part = rows.iloc[start : start + 2_000]
                codes = letter_codes(part["word"].tolist())
                present = np.bitwise_or.reduce(np.uint64(1) << (codes & np.uint64(63)), axis=1)
                yield part["id"].to_numpy(), present.view(np.int64), reduced(codes)

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, letters, symbols in by_length(batch):
                yield pd.DataFrame({"near_id": ids, "near_letters": letters, "key": reduced_keys(symbols).view(np.int64)})

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, letters, symbols in by_length(batch):
                for keys in neighbour_keys(symbols):
                    keys.sort(axis=1)
                    new = np.ones(keys.shape, bool)
                    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                    times = new.sum(axis=1)
                    yield pd.DataFrame({
                        "id": np.repeat(ids, times), "letters": np.repeat(letters, times), "key": keys[new].view(np.int64)
                    })

    texts = words.select("id", "word")
    met = texts.mapInPandas(around, "id long, letters long, key long").join(
        texts.mapInPandas(own, "near_id long, near_letters long, key long"), "key"
    )
    # One edit takes at most one letter out of a word and brings at most one in.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    return (
        met.where(alike & (F.col("id") != F.col("near_id"))).select("id", "near_id").distinct()
        .join(texts, "id").join(texts.toDF("near_id", "near_word"), "near_id")
        .where(F.levenshtein("word", "near_word", 1) == 1).select("id", "near_id")
    )


def variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every frequent word with the form that it is likely a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  Words have
    ``LEAST_LETTERS`` letters or more and ``LEAST_COUNT`` occurrences or more.
    ``form`` is the most frequent word one letter apart (ties: the first in
    code-point order) if it is ``LEAST_RATIO`` times as frequent, else null;
    ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts the words one letter apart.  Null and empty texts have
    no words, repeated rows count again, and other columns are ignored.
    """
    words = stored(
        word_counts(docs, text_col).where(F.col("n") >= LEAST_COUNT).withColumn("id", F.monotonically_increasing_id()), "words"
    )
    others = words.select(F.col("id").alias("near_id"), F.struct((-F.col("n")).alias("order"), "word", "id").alias("near"))
    best = near_words(words).join(others, "near_id").groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    has_form = -F.col("near.order") >= LEAST_RATIO * F.col("n")
    found = stored(
        words.join(best, "id", "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(has_form, F.col("near.word")).alias("form"), F.when(has_form, -F.col("near.order")).alias("form_n"),
            F.when(has_form, F.col("near.id")).alias("to"),
        ),
        "word-forms",
    )
    # Each round doubles the steps taken at once.  Forms grow in frequency by LEAST_RATIO a step, so rounds are few.
    steps = found.where("to is not null").select("id", "to")
    while True:
        ahead = steps.join(steps.toDF("to", "next"), "to", "left")
        if ahead.where("next is not null").isEmpty():
            break
        steps = stored(ahead.select("id", F.coalesce("next", "to").alias("to")), "word-roots")
    roots = steps.join(words.select(F.col("id").alias("to"), F.col("word").alias("root")), "to").select("id", "root")
    return found.join(roots, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
