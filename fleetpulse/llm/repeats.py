"""Periodic runs: stretches of text that repeat the same words over and over.

A run's repeated part, begun at the right word, is a Lyndon word: smaller
than all of its own endings, in one of two opposite orders of words.  The
longest Lyndon word at every place comes out of the first phase of Baier's
suffix sorter: suffixes are grouped by their first word, and groups are
visited from the greatest down, each one lengthening the groups of the
suffixes just before its members.  Each Lyndon word is then extended to both
sides for as long as the words repeat.

Only words inside repeats of several words can belong to a run.  They are
found first, by hashes of running words, so ordinary text costs one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import running_hashes

#: Words that a run has at least; it also has its period twice.
LEAST_WORDS = 12


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    ``ranks`` are whole numbers from 0, each one in use, that order the words.
    """
    groups = max(ranks, default=-1) + 1
    group_of = list(ranks)
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    length = [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    waiting = bytearray(b"\x01") * len(group_of)
    left = list(range(-1, len(group_of) - 1))  # skips places whose groups have been visited
    group = groups - 1
    while group >= 0:
        visited = [place for place in members[group] if group_of[place] == group]
        for place in visited:
            waiting[place] = 0
        followers: dict[int, int] = {}
        for place in visited:
            target = left[place]
            while target >= 0 and not waiting[target]:
                target = left[target]
            while place != target:
                left[place], place = target, left[place]
            if target >= 0:
                followers[target] = followers.get(target, 0) + 1
        parts: dict[tuple[int, int], list[int]] = {}
        for place, times in followers.items():
            parts.setdefault((times, group_of[place]), []).append(place)
        # Of one old group, the suffixes with more followers are greater; each part goes right above the old group.
        for times, old in sorted(parts, reverse=True) if len(parts) > 1 else parts:
            new, upper = len(members), above[old]
            members.append(parts[times, old])
            length.append(length[old] + times * length[group])
            for place in parts[times, old]:
                group_of[place] = new
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
        group = below[group]
    return [length[g] for g in group_of]


def _common(words: bytes, first: int, second: int) -> int:
    """How many words, of four bytes each, are the same from two places on; ``first`` is the smaller."""
    first, second, step, growing, start = 4 * first, 4 * second, 4, True, second * 4
    while step and second < len(words):
        if second + step <= len(words) and words[first : first + step] == words[second : second + step]:
            first, second = first + step, second + step
            step *= 2 if growing else 1
        else:
            growing = False
            step = step // 8 * 4
    return (second - start) // 4


def runs_of_ranks(ranks: Sequence[int], least: int = LEAST_WORDS) -> set[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of ``least`` words or more that hold their period twice."""
    size, greatest = len(ranks), max(ranks, default=0)
    x = np.array(ranks, "<i4")
    ahead, back = x.tobytes(), x[::-1].tobytes()
    found = set()
    for order in (ranks, [greatest - r for r in ranks]):
        periods = np.array(lyndon_lengths(order), np.int64)
        places = np.arange(size)
        ends = places + periods
        repeats = (ends < size) & (x[np.minimum(ends, size - 1)] == x)
        repeats[1:] |= x[ends[1:] - 1] == x[:-1]
        last_end: dict[int, int] = {}
        for place, period in zip(places[repeats].tolist(), periods[repeats].tolist()):
            end = place + period
            if end <= last_end.get(period, 0):
                continue  # inside the run found last
            after, before = _common(ahead, place, end), _common(back, size - end, size - place)
            if before + after >= period:
                last_end[period] = end + after
                if before + period + after >= least:
                    found.add((place - before, before + period + after, period))
    return found


def find_runs(words: Sequence[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a text's words, by start and period."""
    half = least // 2
    # Any run repeats half of the least length, one period further on, and such repeats cover all of it.
    hashes = running_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), half)
    order = np.argsort(hashes)
    twice = hashes[order[1:]] == hashes[order[:-1]]
    if not twice.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][twice], order[:-1][twice])
    change[starts] += 1
    change[starts + half] -= 1
    covered = np.concatenate(([0], np.cumsum(change) > 0, [0]))
    edges = np.flatnonzero(np.diff(covered))
    found = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= least:
            part = words[start:end]
            rank = {w: i for i, w in enumerate(dict.fromkeys(part))}  # any order of words will do
            found += [(start + at, *run) for at, *run in runs_of_ranks([rank[w] for w in part], least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> str:
    """The words joined by one space, without those that a run repeats."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def add_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Add the periodic runs of every text, and the text without their repeats.

    ``runs_col`` is an array of ``start, length, period`` in words, by start
    and period; ``collapsed_col`` holds the words that no run repeats, joined
    by one space.  Words are parted by ASCII white space and compared
    exactly.  Null, empty and blank texts have no runs and collapse to the
    empty text.  All rows and columns are kept; columns of the two names are
    replaced.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = find_runs(words)
            rows.append((*([run[i] for run in runs] for i in range(3)), collapse(words, runs)))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    found = F.col(runs_col)
    numbers = [found[f"{name}s"].alias(name) for name in ("start", "length", "period")]
    return docs.withColumn(runs_col, search(text_col)).withColumns(
        {collapsed_col: found["collapsed"], runs_col: F.arrays_zip(*numbers)}
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and checksums of all runs and of the collapsed text."""
    found = add_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select("doc_id", "runs", "collapsed", longest.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.col2")).alias("start"),
        F.col("most.length"),
        (-F.col("most.col3")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
