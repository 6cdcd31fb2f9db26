"""Runs of words against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regrank.llm import periodic_runs


def _runs(words):
    """(start, length, period) of every run, by start and period."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    best.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def _periodic(rnd, size, letters):
    words = []
    while len(words) < size:
        part = rnd.choices(letters, k=rnd.randint(1, 9))
        words += part * rnd.choice([1, 1, 3, 4, 5, 9]) + part[:rnd.randint(0, len(part))]
    return words


def test_common_length_equals_comparing_word_by_word():
    rnd = random.Random(5)
    for letters in ("a", "ab", "abcd"):
        words = np.array([ord(c) for c in _periodic(rnd, 400, letters)] + [0])
        levels = periodic_runs.compress(words)
        i, j = (np.array([rnd.randrange(len(words) - 1) for _ in range(3000)]) for _ in range(2))
        i, j = i[i != j], j[i != j]
        for a, b, n in zip(i, j, periodic_runs.common_length(levels, i, j)):
            same = 0
            while words[a + same] == words[b + same] and max(a, b) + same < len(words) - 1:
                same += 1
            assert n == same


@pytest.mark.parametrize("candidates", [periodic_runs.CANDIDATES, 7])
def test_runs_equal_brute_force(spark, monkeypatch, candidates):
    rnd = random.Random(6)
    texts = [None, "", "  \t", "one", "x " * 700, "a b " * 300 + "c", " lead a a a a a a\ntail\x0b", "a a a a a", "a b c " * 4,
             "| 1 | 2 | 3 | 4 | 5 | 6 " * 2, "é é é é é é é", "  a  a  a  a  a  a"]
    texts += [" ".join(_periodic(rnd, rnd.randint(1, 300), rnd.choice(["ab", "abc", "abcdefgh"]))) for _ in range(150)]
    monkeypatch.setattr(periodic_runs, "CANDIDATES", candidates)
    found, collapsed = periodic_runs._search(periodic_runs.pa.array([t or "" for t in texts]))
    for text, runs, left in zip(texts, found, collapsed.to_pylist()):
        words = (text or "").split()
        want = _runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report(spark):
    text = "u v " * 5 + "w " + "k " * 10
    rows = [(1, text, "clash"), (1, text, "clash"), (2, None, None), (None, "plain text", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    assert tuple(got[1]) == (1, 2, 0, 10, 2, 5000, sha("0,10,2\n11,10,1\n"), sha("u v w k"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert got[None].collapsed_sha256 == sha("plain text")
    assert periodic_runs.run_report(docs).count() == 4
    assert periodic_runs.run_report(docs.where(F.lit(False))).count() == 0
