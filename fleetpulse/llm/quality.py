"""Quality classification with hierarchical empirical Bayes.

Two sources of evidence decide about a document.  Its text gives a log
likelihood ratio, from words and layout traits that are telling in labelled
documents.  Its origin gives a prior: the share of poor documents at its
site and at its section of the site.  Small sections lean on their site and
small sites on the whole corpus, as strongly as the spread between them
says, so one bad document does not condemn a site of three.

Site and section shares are sums over all documents, labelled or not, taken
by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import erfc, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.words import chunks, hash_words
from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: Labelled documents that the text model is fitted on, about; a sample by hash of the id if there are more.
TRAINING_DOCUMENTS = 30_000
#: Words are counted in this many hash buckets.
WORD_BUCKETS = 1 << 22
#: A word counts if it is in this many labelled documents and its log odds differ by this much.
LEAST_DOCUMENTS, LEAST_LOG_ODDS = 3, 1.5
#: Of the words chosen by a likelihood-ratio test, about this share may differ by chance only.
FALSE_FINDS = 0.05

#: Layout traits: the share of these characters in the text, in steps that widen with the share.
TRAITS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "symbols": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?!"],
    "exclamations": b"!?",
    "spaces": b" \t\r\n",
}
_STEPS = np.array([0.0, 0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.6])
#: One trait more: the share of words that repeat the word before them.
_TRAITS = len(TRAITS) + 1
#: Number under which documents are counted, after words and trait levels.
TOTAL = WORD_BUCKETS + _TRAITS * (len(_STEPS) + 1)
_TRAIT_TABLE = np.array([[c in chars for c in range(256)] for chars in TRAITS.values()])


def _words_and_traits(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and bucket of every word, and each row's trait levels numbered across traits."""
    words = hash_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    parts = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    raw, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
    lengths = np.diff(ends, prepend=0)
    shares = [np.add.reduceat(t[raw], ends - lengths, dtype=np.int64) / lengths for t in _TRAIT_TABLE]
    again = np.zeros(len(rows), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    shares.append(np.bincount(rows, again, minlength=len(texts)) / np.maximum(np.diff(words.first), 1))
    levels = np.array([np.searchsorted(_STEPS, s) + i * (len(_STEPS) + 1) for i, s in enumerate(shares)]).T
    return rows, (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64), levels


@dataclass
class TextModel:
    """Weights of words and trait levels, and the evidence of a text that has no telling word."""

    words: np.ndarray
    traits: np.ndarray
    base: float

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """Log likelihood ratio of poor against good for each text."""
        out = np.zeros(len(texts))
        for part in chunks(texts):
            rows, buckets, levels = _words_and_traits(texts.iloc[part])
            telling = np.flatnonzero(self.words[buckets])
            present = np.unique(rows[telling] * WORD_BUCKETS + buckets[telling])
            found = np.bincount(
                present // WORD_BUCKETS, self.words[present % WORD_BUCKETS], minlength=part.stop - part.start
            )
            out[part] = self.base + found + self.traits[levels].sum(axis=1)
        return out


def likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Twice the log likelihood that two groups gain by a rate each over one joint rate; right for zero counts too.

    ``counts`` has a row for each group, ``totals`` the sizes of the groups.
    Where the rates are equal, the root is spread like a standard error.
    """

    def fit(n: np.ndarray, of: np.ndarray) -> np.ndarray:
        share = n / np.maximum(of, 1)
        return n * np.log(np.where(n > 0, share, 1)) + (of - n) * np.log(np.where(n < of, 1 - share, 1))

    return 2 * (fit(counts, totals).sum(axis=0) - fit(counts.sum(axis=0), totals.sum(axis=0)))


def beyond_chance(statistic: np.ndarray, false_finds: float = FALSE_FINDS) -> np.ndarray:
    """Which likelihood ratios to believe, so that about a share of ``false_finds`` of them is due to chance.

    This is the rule of Benjamini and Hochberg: the more words differ, the less each has to.
    """
    chance = np.array([erfc(sqrt(max(x, 0.0) / 2)) for x in statistic])
    order = np.argsort(chance)
    passed = np.flatnonzero(chance[order] <= false_finds * np.arange(1, len(order) + 1) / max(len(order), 1))
    chosen = np.zeros(len(order), bool)
    chosen[order[: passed[-1] + 1 if len(passed) else 0]] = True
    return chosen


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit on rows of ``text``, ``section`` and ``poor`` (boolean), from counts of the documents with each feature.

    Words are tested among all documents and among those of each section, so
    that a language with few documents has telling words too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for section, docs in batch.groupby("section", dropna=False):
                for part in chunks(docs["text"]):
                    poor = docs["poor"].iloc[part].to_numpy(dtype=np.int64)
                    rows, buckets, levels = _words_and_traits(docs["text"].iloc[part])
                    pairs = np.unique(rows * WORD_BUCKETS + buckets)
                    features = np.concatenate([pairs % WORD_BUCKETS, (WORD_BUCKETS + levels).ravel(), np.full(len(poor), TOTAL)])
                    groups = np.concatenate([poor[pairs // WORD_BUCKETS], np.repeat(poor, _TRAITS), poor])
                    seen, place = np.unique(features, return_inverse=True)
                    n = np.bincount(place * 2 + groups, minlength=2 * len(seen)).reshape(-1, 2)
                    yield pd.DataFrame({"section": section, "feature": seen, "good": n[:, 0], "poor": n[:, 1]})

    found = (
        labelled.select("text", F.coalesce("section", F.lit("")).alias("section"), "poor")
        .mapInPandas(count, "section string, feature long, good long, poor long")
        .groupBy("section", "feature").agg(F.sum("good").alias("good"), F.sum("poor").alias("poor"))
    )
    enough = (F.col("feature") >= WORD_BUCKETS) | (F.col("good") + F.col("poor") >= LEAST_DOCUMENTS)
    # The labelled documents are a bounded sample, and so are their words.
    sections = stored(found, "word-counts")
    overall = sections.groupBy("feature").agg(F.sum("good").alias("good"), F.sum("poor").alias("poor")).where(enough).toPandas()
    sections = sections.where(enough).toPandas()

    size = _TRAITS * (len(_STEPS) + 1)
    table = np.zeros((2, WORD_BUCKETS + size + 1))
    table[:, overall["feature"]] = overall[["good", "poor"]].to_numpy().T
    total = table[:, -1:] + 1.0
    statistics, words = [], []
    for group in (overall, *(g for _, g in sections.groupby("section"))):
        counts, is_word = group[["good", "poor"]].to_numpy(dtype=float).T, group["feature"].to_numpy() < WORD_BUCKETS
        statistics.append(likelihood_ratio(counts[:, is_word], counts[:, group["feature"].to_numpy() == TOTAL]))
        words.append(group["feature"].to_numpy()[is_word])
    words = np.concatenate(words)
    words = np.unique(words[beyond_chance(np.concatenate(statistics))])
    rate = (table[:, words] + 0.5) / total
    odds = np.log(rate[1] / rate[0])
    absent = np.log((1 - rate[1].clip(max=0.999)) / (1 - rate[0].clip(max=0.999)))
    telling = np.abs(odds) >= LEAST_LOG_ODDS
    weights = np.zeros(WORD_BUCKETS, np.float32)
    weights[words[telling]] = (odds - absent)[telling]
    levels = (table[:, WORD_BUCKETS:-1] + 1.0) / total
    return TextModel(weights, np.log(levels[1] / levels[0]), float(absent[telling].sum()))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, share: str, toward: Column) -> float:
    """How many documents a group's prior is worth, from the spread of group shares (method of moments).

    The spread beyond what chance gives groups of their sizes is what tells
    groups apart; without such a spread the prior outweighs any group.
    """
    row = groups.agg(
        F.sum(F.col("n") * (F.col(share) - toward) ** 2).alias("spread"),
        F.sum(toward * (1 - toward)).alias("chance"),
        F.sum(F.col("n") * toward * (1 - toward)).alias("variance"),
        F.sum("n").alias("n"),
    ).first()
    if not row.n:
        return 1.0
    between = max((row.spread - row.chance) / row.n, 1e-6)
    return min(max(row.variance / row.n / between - 1, 1.0), 1e6)


def origin_priors(scored: DataFrame) -> DataFrame:
    """Shrunk share of poor documents per ``site, section`` of rows with ``evidence``: adds ``prior``.

    Null sites and sections are groups of their own.
    """
    share = 1 / (1 + F.exp(-F.col("evidence")))
    sections = stored(
        scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(share).alias("poor")), "sections"
    )
    total = sections.agg(F.sum("poor") / F.sum("n")).first()[0] or 0.5
    overall = F.lit(min(max(total, 1e-4), 1 - 1e-4))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("poor").alias("poor"))
    worth = F.lit(_strength(sites.withColumn("share", F.col("poor") / F.col("n")), "share", overall))
    sites = sites.select(
        F.col("site").alias("_site"), ((F.col("poor") + worth * overall) / (F.col("n") + worth)).alias("site_share")
    )
    joined = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    worth = F.lit(_strength(joined.withColumn("share", F.col("poor") / F.col("n")), "share", F.col("site_share")))
    prior = (F.col("poor") + worth * F.col("site_share")) / (F.col("n") + worth)
    return stored(joined.select("site", "section", prior.alias("prior")), "priors")


def score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    site_col: str = "source", section_col: str = "lang",
) -> DataFrame:
    """Add ``poor_probability`` (0 to 1) to every document.

    ``labels`` holds ``id_col`` and ``poor`` (boolean) for some documents; an
    id labelled both ways counts as poor, and labels that are null or have
    no document are ignored.  Null and empty texts are judged by their
    layout and origin.  All rows and columns are kept; a column named
    ``poor_probability`` is replaced.  Without any label all documents get
    the same even chance.
    """
    known = labels.where(F.col("poor").isNotNull()).groupBy(id_col).agg(F.max("poor").alias("poor"))
    share = TRAINING_DOCUMENTS / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # The sample is bounded, so it can go to every task; the texts stay where they are.
    labelled = docs.select(id_col, F.col(text_col).alias("text"), F.col(section_col).cast("string").alias("section")).join(F.broadcast(chosen), on=id_col)
    shared = docs.sparkSession.sparkContext.broadcast(fit_text_model(labelled))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.evidence(texts))

    origin = [F.col(site_col).alias("site"), F.col(section_col).alias("section")]
    priors = origin_priors(docs.select(*origin, evidence(F.col(text_col)).alias("evidence"))).select(
        F.struct("site", "section").alias("_origin"), F.col("prior").alias("_prior")
    )
    judged = docs.withColumn("_evidence", evidence(F.col(text_col)))
    return (
        judged.join(priors, F.struct(*origin).eqNullSafe(F.col("_origin")), "left")
        .withColumn("poor_probability", 1 / (1 + F.exp(-F.col("_evidence") - _logit(F.col("_prior")))))
        .drop("_evidence", "_origin", "_prior")
    )


def poor_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents that should not be trained on: of low quality, or toxic."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("poor"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not more likely poor than good, with their ``poor_probability``."""
    return score(docs, poor_labels(labels)).where("poor_probability <= 0.5")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the ``documents`` table that pass the quality classifier, with their scores."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return good_documents(docs, labels).select("doc_id", "source", "lang", "poor_probability")
