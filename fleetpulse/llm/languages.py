"""Language identification with character language models.

Each language has an interpolated Kneser-Ney trigram model over letters.
A text gets the language whose model needs the fewest bits per character.
The models live in sorted arrays of 64-bit n-gram keys, so scoring a batch
of texts is one binary search per character over all languages together.

Counts are taken over all training texts and summed by Spark; only their
totals reach the driver.  Of a language with very many trigrams the models
hold the most frequent ones; the totals that they are divided by stay whole,
and each language is cut by itself, so a rare one loses nothing to a large one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import chunks
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

UNKNOWN = "und"
DISCOUNT = 0.75
#: Trigrams that the model of one language holds, the most frequent ones; others are scored by backing off.
MODEL_TRIGRAMS = 1_000_000
#: Distinct texts that the confidence is calibrated on, about.
CALIBRATION_DOCUMENTS = 2_000
#: Bits of one character in an n-gram key: every code point fits.
_CHAR = np.uint64(21)
_BIGRAM = np.uint64((1 << 42) - 1)
_LAST = np.uint64((1 << 21) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram keys of all texts in order, and where each text's keys end.

    Texts are lower-cased, anything but letters becomes one space, and every
    text starts afresh.  A text without letters has no trigrams.
    """
    parts = [np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
    lengths = np.array([len(p) + 2 for p in parts], dtype=np.int64)
    codes = np.zeros(lengths.sum(), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for start, part in zip(starts, parts):
        codes[start + 2 : start + 2 + len(part)] = part
    letter = _letters()[codes]
    row = np.repeat(np.arange(len(parts)), lengths)
    wordy = np.bincount(row, letter, minlength=len(parts)) > 0
    keep = letter | (codes == 0)
    keep[1:] |= letter[:-1]  # the first of the characters after a letter stands for them all
    codes = np.where(letter | (codes == 0), codes, 32)[keep].astype(np.uint64)
    row = row[keep]
    keys = codes[:-2] << _CHAR << _CHAR | codes[1:-1] << _CHAR | codes[2:]
    whole = (row[2:] == row[:-2]) & wordy[row[2:]] & (codes[2:] != 0)
    return keys[whole], np.cumsum(np.bincount(row[2:][whole], minlength=len(parts)))


class _Counts:
    """Sums by key in a sorted array; unknown keys have 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray) -> None:
        self.keys, place = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(place, weights, minlength=len(self.keys))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.sums[at], 0.0)


class LanguageModel:
    """Interpolated Kneser-Ney over character trigrams, from trigram counts.

    ``pairs`` holds sums over all trigrams for each pair of characters:
    ``pair``, the ``total`` and ``followers`` of the trigrams that begin with
    it, and the number of ``contexts`` before it.  It is needed where ``keys``
    are only some of the trigrams.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, pairs: pd.DataFrame | None = None) -> None:
        if pairs is None:
            one, none = np.ones(len(keys)), np.zeros(len(keys))
            both = np.concatenate((keys >> _CHAR, keys & _BIGRAM))
            sums = (np.concatenate(c) for c in ((counts, none), (one, none), (none, one)))
        else:
            both, sums = pairs["pair"].to_numpy().view(np.uint64), (pairs[c].to_numpy() for c in ("total", "followers", "contexts"))
        total, followers, contexts = sums
        self.trigram, self.context, self.followers = _Counts(keys, counts), _Counts(both, total), _Counts(both, followers)
        # Lower orders count in how many contexts a character appears, not how often.
        later = contexts > 0
        ends = np.unique(both[later])
        self.bigram, self.middle = _Counts(both[later], contexts[later]), _Counts(both[later] >> _CHAR, contexts[later])
        self.middle_followers = _Counts(ends >> _CHAR, np.ones(len(ends)))
        self.unigram, self.pairs = _Counts(ends & _LAST, np.ones(len(ends))), len(ends)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Chance of the last character of each trigram after the first two."""

        def interpolate(count, total, followers, lower):
            seen = np.maximum(total, 1)
            own = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * followers * lower) / seen
            return np.where(total > 0, own, lower)

        last, pair, context = keys & _LAST, keys & _BIGRAM, keys >> _CHAR
        any_letter = np.full(len(keys), 1 / 0x110000)
        single = interpolate(self.unigram(last), np.full(len(keys), self.pairs), len(self.unigram.keys), any_letter)
        double = interpolate(self.bigram(pair), self.middle(pair >> _CHAR), self.middle_followers(pair >> _CHAR), single)
        return interpolate(self.trigram(keys), self.context(context), self.followers(context), double)


class Identifier:
    """Models of several languages with their joint table of trigram costs in bits."""

    def __init__(self, counts: pd.DataFrame, pairs: pd.DataFrame) -> None:
        self.languages = sorted(counts["lang"].unique())
        self.models = []
        for name in self.languages:
            own = counts[counts["lang"] == name]
            self.models.append(LanguageModel(own["key"].to_numpy().view(np.uint64), own["n"].to_numpy(), pairs[pairs["lang"] == name]))
        self.keys = np.unique(counts["key"].to_numpy().view(np.uint64))
        self.costs = self._bits(self.keys)
        self.sharpness = 10.0

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        return np.array([-np.log2(m.probability(keys)) for m in self.models], dtype=np.float32)

    def entropies(self, texts: pd.Series) -> np.ndarray:
        """Bits per character by language and text; NaN for texts without letters."""
        out = np.full((len(self.languages), len(texts)), np.nan)
        for part in chunks(texts) if self.languages else ():
            keys, ends = trigrams(texts.iloc[part])
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            unseen = np.flatnonzero(self.keys[at] != keys)
            rest, place = np.unique(keys[unseen], return_inverse=True)
            sizes = np.diff(ends, prepend=0)
            full = np.flatnonzero(sizes)
            for i, (costs, model) in enumerate(zip(self.costs, self.models)):
                bits = costs[at]
                bits[unseen] = -np.log2(model.probability(rest))[place]
                if len(full):
                    sums = np.add.reduceat(bits, (ends - sizes)[full], dtype=np.float64)
                    out[i, part.start + full] = sums / sizes[full]
        return out

    def confidence(self, entropies: np.ndarray) -> np.ndarray:
        """Share of the best language if each is weighted by its distance from the best; NaN becomes 0."""
        if not len(entropies):
            return np.zeros(entropies.shape[1])
        weights = np.exp2(-self.sharpness * (entropies - entropies.min(axis=0)))
        return np.nan_to_num(1 / weights.sum(axis=0), nan=0.0)

    def calibrate(self, entropies: np.ndarray, languages: np.ndarray, weights: np.ndarray) -> None:
        """Choose the sharpness under which confidences agree best with how often they are right."""
        known = ~np.isnan(entropies).any(axis=0) if len(self.languages) else np.zeros(0, bool)
        if not known.any():
            return
        right = np.array(self.languages)[entropies[:, known].argmin(axis=0)] == languages[known]

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            chance = self.confidence(entropies[:, known]).clip(1e-6, 1 - 1e-6)
            return -np.average(np.where(right, np.log(chance), np.log(1 - chance)), weights=weights[known])

        self.sharpness = min(np.geomspace(1, 1000, 31), key=loss)


def model_tables(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """From ``lang, key, n``: the ``most`` frequent trigrams of each language, and sums by pair over all of them.

    Of equally frequent trigrams at the limit all are left out, so that the
    choice does not depend on their order.
    """
    by_count = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("types"))
    held = F.sum("types").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    # Where even the most frequent ones are too many, those stay.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n")))
    least = by_count.select("lang", "n", held.alias("held"), rank.alias("rank")).where((F.col("held") <= most) | (F.col("rank") == 1))
    frequent = counts.join(least.groupBy("lang").agg(F.min("n").alias("least")), "lang").where("n >= least")
    begins = F.struct(F.shiftright("key", 21).alias("pair"), F.col("n").alias("total"), F.lit(1).alias("followers"), F.lit(0).alias("contexts"))
    ends = F.struct(F.col("key").bitwiseAND(F.lit(int(_BIGRAM))).alias("pair"), F.lit(0).cast("long").alias("total"),
                    F.lit(0).alias("followers"), F.lit(1).alias("contexts"))
    pairs = counts.select("lang", F.inline(F.array(begins, ends))).groupBy("lang", "pair").agg(
        *[F.sum(c).alias(c) for c in ("total", "followers", "contexts")]
    )
    return frequent.select("lang", "key", "n"), pairs


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", model_trigrams: int = MODEL_TRIGRAMS) -> Identifier:
    """Count trigrams over all rows with a language and build the models."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for part in chunks(rows["text"]):
                    found, n = np.unique(trigrams(rows["text"].iloc[part])[0], return_counts=True)
                    keys, sums = totals.get(lang, (found[:0], n[:0]))
                    merged = _Counts(np.concatenate((keys, found)), np.concatenate((sums, n)))
                    totals[lang] = merged.keys, merged.sums.astype(np.int64)
        for lang, (keys, sums) in totals.items():
            yield pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": sums})

    counts = stored(
        labelled.mapInPandas(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")), "trigrams"
    )
    frequent, pairs = model_tables(counts, model_trigrams)
    model = Identifier(frequent.toPandas(), pairs.toPandas())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def entropies(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.entropies(texts).T))

    # Copies are one text with more weight, and only numbers leave the executors.
    share = CALIBRATION_DOCUMENTS / max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = chosen.groupBy("text", "lang").agg(F.count(F.lit(1)).alias("n")).select("lang", "n", entropies("text").alias("bits")).toPandas()
    if len(sample):
        model.calibrate(np.array(sample["bits"].tolist(), dtype=float).T, sample["lang"].to_numpy(), sample["n"].to_numpy())
    return model


def identify(text: Column, model: Identifier, spark: SparkSession, least_confidence: float = 0.0) -> Column:
    """The language of a text column: a struct of ``lang`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so
    are all texts if there was nothing to learn from.  Texts scored below
    ``least_confidence`` are rejected as ``und`` too.  Ties go to the first
    language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        entropies = model.entropies(texts)
        scores = model.confidence(entropies)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        best = np.nan_to_num(entropies, nan=np.inf).argmin(axis=0) if model.languages else np.zeros(len(texts), int)
        known = (scores > 0) & (scores >= least_confidence)
        return pd.DataFrame({"lang": names[np.where(known, best, len(model.languages))], "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of it, by checksum of the id."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model, spark).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
