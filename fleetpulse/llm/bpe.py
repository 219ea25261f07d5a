"""Byte-level BPE encoding and decoding with a published vocabulary.

The encoding of a word follows from the encodings of its prefixes: the last
token of a word is the one suffix that may stand after the last token of
what precedes it, because BPE would never merge across that boundary.  So
the distinct words of a batch are arranged as a trie and walked depth first,
keeping the last token of every prefix on the current path; prefixes that
words share are encoded once.  Words seen before are looked up.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.memory import give_back
from fleetpulse.llm.words import chunks
from fleetpulse.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level BPE splits text into words before merging.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space as the word pattern sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Coarser pieces, which always end where a word ends; most are one word, and they are quick to find.
PIECE_PATTERN = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else 256 and up in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` JSON format."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        vocabulary = {t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        self.texts = {i: as_bytes(t) for t, i in vocabulary.items()}
        self.packed = {t: i.to_bytes(4, "little") for i, t in self.texts.items()}
        self.texts |= {i: t.encode() for t, i in self.special.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.beginnings = {t[:n] for t in self.packed for n in range(1, len(t) + 1)}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._joins: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """Encode by merging the best-ranked pair again and again."""
        parts = [word[i : i + 1] for i in range(len(word))]
        rank_of, last = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank_of(pair, last) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == last:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def joins(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left``: merging the two together keeps the boundary."""
        fits = self._joins[left, right] = self.merge(left + right) == [t for t in (left, right) if t]
        return fits

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Encode distinct words: ``(word, ids)``, ids packed as little-endian unsigned 32-bit integers.

        Sorted words are a trie in depth-first order: what a word has in
        common with the one before it is the part of the path to keep.
        """
        packed, joins, beginnings = self.packed, self._joins, self.beginnings
        last: list[bytes] = [b""]  # last token of the prefix of each length
        reach = [0]  # where a token that covers the prefix's end can begin at the earliest
        path = b""
        for word in sorted(words):  # in the order of their bytes, too
            raw = word.encode("utf-8", "replace")
            shared = 0
            while shared < len(path) and raw[shared : shared + 1] == path[shared : shared + 1]:
                shared += 1
            del last[shared + 1 :], reach[shared + 1 :]
            earliest = reach[shared]
            for end in range(shared + 1, len(raw) + 1):
                while earliest < end and raw[earliest:end] not in beginnings:
                    earliest += 1
                reach.append(earliest)
                for start in range(earliest, end):
                    token = raw[start:end]
                    if token in packed:
                        fits = joins.get((last[start], token))
                        if fits or fits is None and self.joins(last[start], token):
                            last.append(token)
                            break
                else:
                    raise ValueError(f"the vocabulary lacks the byte {raw[end - 1]}")
            path, tokens, end = raw, [], len(raw)
            while end:
                tokens.append(packed[last[end]])
                end -= len(last[end])
            tokens.reverse()
            yield word, b"".join(tokens)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed token ids of each text; special tokens written out in a text become their ids."""
        split = []
        for text in texts:
            pieces, start = [], 0
            for m in self._special_pattern.finditer(text) if text and any(t in text for t in self.special) else ():
                pieces += [*PIECE_PATTERN.findall(text, start, m.start()), m.group()]
                start = m.end()
            split.append(pieces + PIECE_PATTERN.findall(text or "", start))
        for remembered in (self._known, self._joins):
            if len(remembered) > REMEMBERED_PIECES:
                remembered.clear()
        known = self._known
        new = {p for pieces in split for p in pieces if p not in known}
        words = {p: [p] if p in self.special or p.lstrip(" ").isalpha() else WORD_PATTERN.findall(p) for p in new}
        ids = dict(self.encode_words({w for parts in words.values() for w in parts if w not in self.special}))
        ids |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        known.update((p, b"".join([ids[w] for w in parts])) for p, parts in words.items())
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        return b"".join([self.texts[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _encode_batch(codec: Codec, texts: pd.Series) -> list[bytes]:
    """Encode without garbage collections, which would scan the codec's growing tables again and again."""
    gc.disable()
    try:
        return [i for part in chunks(texts) for i in codec.encode(texts.iloc[part])]
    finally:
        gc.enable()


@contextmanager
def _codec(definition: str) -> Iterator[Codec]:
    """A codec for one task; what it remembers does not stay in the worker."""
    codec = Codec(definition)
    try:
        yield codec
    finally:
        codec.__dict__.clear()
        give_back()


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's content, from ``folder`` or else the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts as ``ids_col``: binary, little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens (an empty value).  All rows and
    columns are kept; a column named ``ids_col`` is replaced.
    """
    # A vocabulary file is a few MB, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _codec(shared.value) as codec:
            for texts in batches:
                yield pd.Series(_encode_batch(codec, texts), dtype=object)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(ids: Column, spark: SparkSession, vocabulary: str) -> Column:
    """The texts of packed token ids, as :func:`encode` makes them; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _codec(shared.value) as codec:
            for batch in batches:
                yield pd.Series([None if i is None else codec.decode(i) for i in batch], dtype=object)

    return texts(ids)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``trip``: the ``ids`` of ``text`` and the text ``decoded`` from them, made by one worker in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids binary, decoded string")
    def trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with _codec(shared.value) as codec:
            for texts in batches:
                ids = _encode_batch(codec, texts)
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.withColumn("trip", trip("text"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of each document's ids and of the text decoded from them."""
    trips = round_trip(docs.select("doc_id", "text"), read_vocabulary(tokenizer_dir))
    return trips.select(
        "doc_id",
        (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return token_digests(spark.read.parquet(table_path(root, "documents")))
