"""Word and shingle hashes of many texts at once, as numpy arrays.

Texts are laid end to end in one byte buffer, so that splitting and hashing
cost a few vector operations per batch instead of a Python call per word.
Equal words have equal hashes in every process and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text hashed together; one longer text forms a chunk of its own.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Bytes that form words: ASCII letters and digits, and every byte of a non-ASCII character.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        grown = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        grown[0] = 1
        table = _powers[base] = np.multiply.accumulate(grown)
    return table[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values so that their order and low bits look random."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts, in order.

    ``hashes`` holds one 64-bit hash per word; the words of text ``i`` are
    ``hashes[first[i]:first[i + 1]]``.
    """

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def hash_words(texts: Sequence[str | None]) -> Words:
    """Hash the lower-cased words of each text; punctuation and white space separate words.

    Null and empty texts have no words.
    """
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    ends_of_text = np.cumsum([len(p) + 1 for p in parts])
    letter = _LETTER[raw]
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if letter[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64))
    terms = (raw.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw))
    # reduceat sums from each start to the next one; separators between words add nothing.
    terms[~letter] = 0
    sums = np.add.reduceat(terms, starts)
    hashes = mix(sums * _power_table(_INVERSE, len(raw))[starts] + (ends - starts).astype(np.uint64))
    first = np.concatenate(([0], np.searchsorted(starts, ends_of_text)))
    return Words(hashes, first)


def running_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` successive words; empty if there are fewer words.

    Each hash follows from running sums (Karp-Rabin), so the cost does not
    depend on ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _power_table(_BASE, len(hashes)))))
    return mix((sums[size:] - sums[:n]) * _power_table(_INVERSE, n))


def chunks(texts: Sequence[str | None]) -> Iterator[slice]:
    """Cut a batch into slices of about ``CHUNK_BYTES``, so memory follows the texts, not the row count."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "") + 1
        if total >= CHUNK_BYTES:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def hashed(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row position, word hashes) for every text of a batch."""
    texts = list(texts)
    for part in chunks(texts):
        words = hash_words(texts[part])
        for i in range(part.stop - part.start):
            yield part.start + i, words.of(i)
