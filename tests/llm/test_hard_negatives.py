"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regrank.llm import hard_negatives as hn


def _brute(rows, anchors, k=5, m=10):
    held = []
    for i, v, label, _ in {(r[0], None if r[1] is None else tuple(r[1]), r[2], 0) for r in rows}:
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v):
            held.append((i, [math.floor(256 * x) for x in v], label))
    out = []
    for i, v, label in held:
        if not anchors(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in held if (j, w, other) != (i, v, label))
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:m]
            out += [(i, j, n, s[1], -p, -s[0]) for n, s in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket_rows,spans", [(hn.BUCKET_ROWS, hn.SPANS), (23, 3)])
def test_equals_scoring_every_pair(spark, monkeypatch, bucket_rows, spans):
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        # a third of all rows has one label; lengths differ, scores tie often
        c = rnd.choice(centres)
        rows.append((i, [round(x + rnd.gauss(0, .4), 1) * rnd.choice([.1, 1, 3]) for x in c], rnd.choice([0, 0, 1, 2, 3]), "clash"))
    rows += [(400, None, 1, ""), (410, [1.0, None], 1, ""), (420, [float("nan")] * 6, 1, ""), (430, [1.0] * 6, None, ""),
             (None, [1.0] * 6, 1, ""), (440, [0.0] * 6, 1, ""), (450, [float("inf")] * 6, 1, ""), (460, [], 1, ""), (470, [2.0] * 6, 9, "")]
    rows += rows[:40]
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hn, "SPANS", spans)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, place string").repartition(5)
    got = sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    want = _brute(rows, lambda i: i % 10 == 0)
    assert got == want and len(want) > 500


def test_bounds_hold_and_prune():
    rnd = np.random.default_rng(9)
    rows = rnd.normal(size=(300, 5)) * rnd.choice([.01, 1, 50], (300, 1))
    rows[:20] = rows[20:40] * 2
    references = rows[[0, 50, 100]] / np.linalg.norm(rows[[0, 50, 100]], axis=1, keepdims=True)
    size = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ references.T / size[:, None], -1, 1))
    group = hn.Group(angles, angles, size, size)
    whole = hn.Group(*(f(angles[:30], 0)[None] for f in (np.min, np.max)), *(np.array([f(size[:30])]) for f in (min, max)))
    narrow = 0
    for row, s, a in zip(rows, size, angles):
        low, high = group.scores(a, s)
        assert ((low <= rows @ row) & (rows @ row <= high)).all()
        narrow += np.mean(high - low < s * size)
        low, high = whole.scores(a, s)
        assert low[0] <= (rows[:30] @ row).min() and (rows[:30] @ row).max() <= high[0]
    assert narrow / len(rows) > 0.3


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
