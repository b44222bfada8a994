"""Periodic runs against a direct search; all texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from brickyard.llm import periodic


def direct_runs(words):
    """Every maximal stretch for every period, less those that a smaller period explains."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def sequences():
    rng = random.Random(5)
    for n in (0, 1, 5, 6, 7, 40, 300):
        yield [0] * n
        yield [i % 2 for i in range(n)]
        yield [i % 3 for i in range(n)]
    for _ in range(250):
        out = []
        while len(out) < rng.randrange(1, 160):
            piece = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 9))]
            piece *= rng.choice([1, 1, 2, 3, 4, 5, 9])
            out += piece * rng.choice([1, 1, 4, 5]) + piece[:rng.randrange(len(piece))]
        yield out


def test_runs_match_a_direct_search():
    for words in sequences():
        assert periodic.find_runs(np.array(words, np.int64)) == direct_runs(words), words


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_common_stretches(letters):
    rng = random.Random(letters)
    words = [rng.randrange(letters) for _ in range(60)] * 3
    grammar = periodic.Grammar(np.array(words, np.int64))
    for _ in range(800):
        i, j = sorted(rng.sample(range(len(words) + 1), 2))
        after = next((k for k in range(len(words) - j) if words[i + k] != words[j + k]), len(words) - j)
        before = next((k for k in range(i) if words[i - 1 - k] != words[j - 1 - k]), i)
        assert (grammar.common(i, j, True), grammar.common(i, j, False)) == (after, before)


def test_small_blocks_find_the_same(monkeypatch):
    words = np.array([1, 2, 3] * 40 + [7] * 9 + [1, 2] * 30, np.int64)
    whole = periodic.find_runs(words)
    monkeypatch.setattr(periodic, "BLOCK", 16)
    assert periodic.find_runs(words) == whole == direct_runs(words.tolist())


def test_documents(spark):
    """A no-break space is part of a word."""
    again = "x y " * 4 + "x z"
    texts = [(1, again), (2, None), (None, ""), (4, "  one\ttwo \x0b"), (5, "a\u00a0b " * 6), (5, again)]
    table = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "7 as runs", "'old' as collapsed")
    rows = periodic.with_runs(table).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows] == [
        (1, [(0, 9, 2)], "x y z"), (2, [], ""), (None, [], ""), (4, [], "one two"), (5, [(0, 6, 1)], "a\u00a0b"), (5, [(0, 9, 2)], "x y z")]
    first, second = periodic.run_digests(table).limit(2).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(first) == (1, 1, 0, 9, 2, 4500, sha("0,9,2\n"), sha("x y z"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic.run_digests(table.limit(0)).isEmpty()
