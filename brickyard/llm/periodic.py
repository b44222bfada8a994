"""Stretches of a text that repeat one sequence of words over and over.

Recompression turns a text into a grammar: blocks of one symbol and pairs of
two become new symbols by turns, until one is left.  Equal stretches are cut up
alike but for their ends, so two places are compared over any length in a few
steps up and down the grammar.  A stretch of four periods q or more covers four
neighbouring multiples of q.  Only where the words there agree is the grammar
asked how far the repetition extends to both sides, which gives its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4  # at least so many periods; the search relies on it
LEAST_WORDS = 6
BLOCK = 1 << 20  # places compared at once


class Level(NamedTuple):
    """A text as symbols; boundary i lies before symbol i."""
    names: list[int]  # equal names stand for equal words
    at: list[int]  # the word at which each boundary lies
    up: list[int]  # the same boundary one level up, or -1
    phrase: list[int]  # the symbol one level up that holds each symbol
    first: list[int]  # each boundary of the level above on this one


def _renamed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same small number for the same pair."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def _pair_starts(names: np.ndarray, level: int) -> np.ndarray:
    """Where pairs begin: symbols are dealt to a left and a right side by name, as long as that gives no pair."""
    while True:
        mixed = (names + 1 + level * 0x632BE5AB).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        right = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
        starts = max(np.flatnonzero(~right[:-1] & right[1:]), np.flatnonzero(right[:-1] & ~right[1:]), key=len)
        if len(starts):
            return starts
        level += 1009


class Grammar:
    """The levels of a text's run-length grammar, words first."""

    def __init__(self, words: np.ndarray):
        self.levels: list[Level] = []
        names, at = words, np.arange(len(words) + 1)
        while True:
            first = count = None
            if len(names) > 1:
                if len(self.levels) % 2 == 0:  # blocks of one symbol
                    first = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
                    count = np.diff(first, append=len(names))
                else:
                    starts = _pair_starts(names, len(self.levels))
                    first = np.delete(np.arange(len(names)), starts + 1)
                    second = np.zeros(len(names), np.int64)
                    second[starts] = names[starts + 1] + 1
                    count = second[first]
            if first is None:
                self.levels.append(Level(names.tolist(), at.tolist(), [], [], []))
                return
            bounds = np.append(first, len(names))
            up = np.full(len(names) + 1, -1)
            up[bounds] = np.arange(len(bounds))
            phrase = np.repeat(np.arange(len(first)), np.diff(bounds))
            self.levels.append(Level(names.tolist(), at.tolist(), up.tolist(), phrase.tolist(), bounds.tolist()))
            names, at = _renamed(names[first], count), at[bounds]

    def common(self, i: int, j: int, forward: bool) -> int:
        """How many words agree after (or else before) the boundaries i < j."""
        depth, u, v, back = 0, i, j, 0 if forward else 1
        while True:
            names, at, up, phrase, first = self.levels[depth]
            if (v == len(names)) if forward else (u == 0):
                return abs(at[u] - i)
            if up and (a := up[u]) >= 0 and (b := up[v]) >= 0:
                above = self.levels[depth + 1].names
                if (a >= back and b < len(above) + back) and above[a - back] == above[b - back]:
                    depth, u, v = depth + 1, a, b
                    continue
            if names[u - back] == names[v - back]:
                n = 1
                if up and depth % 2 == 0:  # what is left of the shorter block agrees at once
                    n = (min(first[phrase[u] + 1] - u, first[phrase[v] + 1] - v) if forward
                         else min(u - first[phrase[u - 1]], v - first[phrase[v - 1]]))
                u, v = (u + n, v + n) if forward else (u - n, v - n)
            elif depth == 0:
                return abs(u - i)
            else:
                depth -= 1
                first = self.levels[depth].first
                u, v = first[u], first[v]


def _candidates(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(period, place) where the word at ``place`` and those one, two and three periods before agree, by period."""
    n = len(words)
    periods = np.arange(1, n // REPEATS + 1)
    counts = (n - 1) // periods - (REPEATS - 2)
    total = np.cumsum(counts)
    cuts = np.unique(np.searchsorted(total, np.arange(0, int(total[-1]) if len(total) else 0, BLOCK)))
    for low, high in zip(cuts, [*cuts[1:], len(periods)]):
        many = counts[low:high]
        q = np.repeat(periods[low:high], many)
        place = (np.arange(len(q)) - np.repeat(np.cumsum(many) - many, many) + REPEATS - 1) * q
        # All words between agree with those one period later too; a few of them rule out most chance matches.
        for back in (0, 1, 2, 0.5, 1.5, 0.25, 0.75, 1.25, 1.75):
            x = place - (back * q).astype(np.int64)
            same = words[x] == words[x - q]
            q, place = q[same], place[same]
        yield from zip(q.tolist(), place.tolist())


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of a sequence of numbers, by start and period.

    A run has a smallest period, at least four times (and ``LEAST_WORDS`` words),
    and can't be extended with that period to either side.
    """
    grammar, runs, wide = None, [], []
    period, covered = 0, -1
    for q, place in _candidates(words):
        if q != period:
            period, covered = q, -1
            wide = [run for run in wide if run[1] >= REPEATS * q]  # shorter ones hold no repetition from here on
        # Within a repetition found before, with this period or one that divides it.
        if place < covered or any(q % p == 0 and s <= place - (REPEATS - 1) * q and place < s + length for s, length, p in wide):
            continue
        grammar = grammar or Grammar(words)
        start = place - q - grammar.common(place - q, place, False)
        end = place + grammar.common(place - q, place, True)
        if end - start >= REPEATS * q:
            covered = end
            if end - start >= LEAST_WORDS and not any(s == start and s + length == end for s, length, _ in wide):
                runs.append((start, end - start, q))
                wide.append(runs[-1])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its ``runs`` and ``collapsed`` text instead of ``text``.

    ``runs`` are those of the text's words, an array of (start, length, period)
    that counts words from 0.  ``collapsed`` has the words joined by one space,
    less those that any run repeats: all after its first period.  Null and empty
    texts have no runs and collapse to ''.  Columns of those two names are replaced.
    """
    others = [c for c in docs.columns if c not in (text, "runs", "collapsed")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for value in batch.column(0):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(words).decode())
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(run)), pa.array(collapsed, pa.string())],
                                             [*others, "runs", "collapsed"])

    kept = docs.select(others)
    schema = kept.withColumn("runs", F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>")).withColumn(
        "collapsed", F.lit(None).cast("string")).schema
    return docs.select(F.col(text).cast("string"), *others).mapInArrow(scan, schema)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each of ``docs``: its id, number of runs, most repeated run, and digests of all runs and of the collapsed text.

    The run with the most periods counts, of equal ones that with the smallest
    start, then period; its columns are null without a run.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = with_runs(docs.select(F.col(id_col), F.col(text).alias("text"))).withColumn("most", most)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("(1000 * most.length) div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
