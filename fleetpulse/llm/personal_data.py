"""Find and mask personal data by weak supervision, in DataFrame functions only.

Strict patterns find most spans.  What they miss, such as two card numbers
that stand side by side, is proposed by looser patterns, on which four
labelers vote: the value's form, a gazetteer of number prefixes, telling
words before it, and its isolation from other text.  Nobody labels spans by
hand: expectation-maximisation estimates from agreements how reliable each
labeler is, and the resulting probabilities train a logistic classifier that
accepts or rejects each proposal.  The classifier also sees traits on which
no labeler votes, such as digits or signs next to the value.  It learns them
from values on which the labelers agree; they decide where votes are split.

Proposals are counted over all texts, by pattern of votes and traits, so what
reaches the driver has a few hundred rows per kind at most.  The fitted weights go into the
second pass as constants; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  Possessive repeats and look-behinds change no match; they keep the search linear on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser proposals, each a value that can stand inside a longer run of digits and separators.
PROPOSED = {
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?:\+?(?<![0-9])[0-9]{1,3} ?|(?<![0-9]))\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?![0-9])",
}
#: First digits that are in use: public networks, card issuers, calling codes.
GAZETTEER = {
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words that announce a value, in the languages of the corpus.
CONTEXT = {
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|dirección|from)\W*$",
    "card": r"(?i)\b(?:card|visa|mastercard|carte|karte|tarjeta|number)\W*$",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|téléphone|telefon|teléfono)\W*$",
}
LABELERS = ("form", "gazetteer", "context", "isolated")
#: Share of true and of false values that pass a form's check, where arithmetic tells it: one number in ten passes Luhn.
KNOWN_FORM = {"card": (0.99, 0.1)}
TRAITS = ("spaced", "long", "after_number", "before_number", "marked")
#: Digits beyond which a value counts as long.
USUAL_DIGITS = {"ip": 8, "card": 16, "phone": 10}
CONTEXT_CHARS = 24

_FOUND = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in code points and the text around them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(
        between.alias("gap"), values.alias("value"), F.slice(between, 2, F.greatest(F.size(values), F.lit(1))).alias("next")
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        match = F.struct(
            start.alias("start"), end.alias("end"), step["value"].alias("value"),
            F.right(step["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(step["next"], F.lit(2)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    empty = F.array().cast(_FOUND)
    found = F.aggregate(
        F.filter(steps, lambda s: s["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda state: state["found"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int"))),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The checks that a match of a strict pattern must pass."""
    if kind == "ip":
        part = r"0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
        return F.regexp_like(value, F.lit(rf"^{part}\.{part}\.{part}\.{part}$"))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    """The labelers' votes on a proposal, in the order of ``LABELERS``."""
    value = span["value"]
    form = F.length(_digits(value)).between(10, 13) if kind == "phone" else _valid(kind, value)
    alone = F.regexp_like(span["before"], F.lit(r"(?:^|[\s\"'(,;:])$")) & ~F.regexp_like(span["after"], F.lit(r"^\w"))
    return [
        form,
        F.regexp_like(value, F.lit(GAZETTEER[kind])),
        F.regexp_like(span["before"], F.lit(CONTEXT[kind])),
        alone,
    ]


def _traits(kind: str, span: Column) -> list[Column]:
    """What else tells of a proposal's nature, in the order of ``TRAITS``."""
    return [
        F.regexp_like(span["value"], F.lit("[ -]")),
        F.length(_digits(span["value"])) > USUAL_DIGITS[kind],
        F.regexp_like(span["before"], F.lit(r"[0-9][^0-9A-Za-z]?$")),
        F.regexp_like(span["after"], F.lit(r"^[^0-9A-Za-z]?[0-9]")),
        F.regexp_like(span["before"], F.lit(r"[#=/_-]$")),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Per kind, the classifier's bias and one weight per labeler and trait; and the labelers' reliabilities."""

    weights: dict[str, tuple[float, ...]]
    reliability: dict[str, tuple[tuple[float, float], ...]]

    def accepts(self, kind: str, span: Column) -> Column:
        bias, *weights = self.weights[kind]
        inputs = _votes(kind, span) + _traits(kind, span)
        return sum((F.when(x, F.lit(w)).otherwise(0.0) for x, w in zip(inputs, weights)), F.lit(bias)) >= 0


def estimate(
    patterns: Iterable[tuple[tuple[bool, ...], int]], known_form: tuple[float, float] | None = None, rounds: int = 60
) -> tuple[list, list]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the chance of a yes from each labeler for true and for false
    values, and the chance that each pattern's values are true.  Prior
    counts say that labelers are right more often than not; they decide
    where there is little data or labelers never disagree.  ``known_form``
    gives the first labeler's chances where they needn't be estimated.
    """
    patterns = list(patterns)
    rates = [known_form or (0.8, 0.3)] + [(0.8, 0.3)] * (len(LABELERS) - 1)
    share, chances = 0.5, []
    for _ in range(rounds):
        chances = []
        for votes, _ in patterns:
            odds = log(share / (1 - share)) + sum(
                log(t / f) if v else log((1 - t) / (1 - f)) for v, (t, f) in zip(votes, rates)
            )
            chances.append(1 / (1 + exp(-odds)))
        true = sum(p * n for p, (_, n) in zip(chances, patterns))
        total = sum(n for _, n in patterns)
        share = (true + 5) / (total + 10)
        rates = [
            (
                (sum(p * n for p, (v, n) in zip(chances, patterns) if v[i]) + 8) / (true + 10),
                (sum((1 - p) * n for p, (v, n) in zip(chances, patterns) if v[i]) + 3) / (total - true + 10),
            )
            for i in range(len(LABELERS))
        ]
        if known_form:
            rates[0] = known_form
    return rates, chances


def train(patterns: list[tuple[tuple[bool, ...], int]], chances: list[float], steps: int = 400) -> tuple[float, ...]:
    """Logistic regression of the estimated chances on votes and traits: bias and weights.

    Values count by how sure their chance is, so those with split votes
    don't blur what the clear ones teach.
    """
    weights = [0.0] * (len(patterns[0][0] if patterns else LABELERS + TRAITS) + 1)
    patterns = [(inputs, n * abs(2 * chance - 1)) for (inputs, n), chance in zip(patterns, chances)]
    total = sum(n for _, n in patterns) or 1
    for _ in range(steps):
        slope = [0.0] * len(weights)
        for (seen, n), chance in zip(patterns, chances):
            inputs = (1.0, *map(float, seen))
            error = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, inputs)))) - chance
            slope = [s + error * x * n / total for s, x in zip(slope, inputs)]
        weights = [w - 2.0 * s - 0.002 * w for w, s in zip(weights, slope)]
    return tuple(weights)


def fit(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Estimate labeler reliabilities and train the span classifier on all texts, without labels."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    seen = [
        F.transform(_matches(text, PROPOSED[kind]),
                    lambda s: F.struct(F.lit(kind).alias("kind"), F.array(*_votes(kind, s), *_traits(kind, s)).alias("inputs")))
        for kind in PROPOSED
    ]
    counted = docs.select(F.explode(F.concat(*seen)).alias("v")).groupBy("v.kind", "v.inputs").count().collect()
    weights, reliability = {}, {}
    for kind in PROPOSED:
        patterns = [(tuple(r.inputs), r["count"]) for r in counted if r.kind == kind]
        votes = [(inputs[: len(LABELERS)], n) for inputs, n in patterns]
        reliability[kind], chances = estimate(votes, KNOWN_FORM.get(kind))
        weights[kind] = train(patterns, chances)
    return SpanModel(weights, reliability)


def find_spans(docs: DataFrame, model: SpanModel, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: an array of ``kind, start, end, added``, by kind as in ``KINDS``, then by start.

    Places are code points, ends exclusive.  Spans of the strict patterns
    are never overlapping within a kind; ``added`` marks accepted proposals,
    which overlap no strict span of their kind.  A null or empty text has an
    empty array.  All rows and columns are kept; a column named
    ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict = {k: F.filter(_matches(text, STRICT[k]), lambda s: _valid(k, s["value"])) for k in KINDS}
    proposed = {
        k: F.filter(_matches(text, p), lambda s: model.accepts(k, s)) for k, p in PROPOSED.items()
    }
    found = docs.withColumn(
        "_found", F.struct(*[c.alias(k) for k, c in strict.items()], *[c.alias(f"more_{k}") for k, c in proposed.items()])
    )

    def of_kind(kind: str) -> Column:
        own = F.col("_found")[kind]
        as_span = lambda added: lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(added).alias("added")
        )
        spans = F.transform(own, as_span(False))
        if kind not in PROPOSED:
            return spans
        new = F.filter(
            F.col("_found")[f"more_{kind}"],
            lambda s: ~F.exists(own, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )
        return F.array_sort(F.concat(spans, F.transform(new, as_span(True))))

    return found.withColumn(spans_col, F.concat(*[of_kind(k) for k in KINDS])).drop("_found")


def mask(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets, such as ``[email]``; touching or nested spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(state: Column, s: Column) -> Column:
        start, end = s["start"], s["end"]
        new = F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], end).alias("at"),
            F.when(start >= state["at"], new).otherwise(state["out"]).alias("out"),
        )

    masked = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table: counts, a checksum of the strict spans, all spans."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_spans(docs, fit(docs))
    strict = F.filter("spans", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(_listed(strict), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
