"""Repeat removal against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

from regrank.llm.repeated_text import cut, front_code, merge_runs, remove_repeats


def _brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _made_up_texts(seed, letters, n=60):
    """Invented strings: copies, edited copies, shared passages, long runs and short texts."""
    rnd = random.Random(seed)
    word = lambda size: "".join(rnd.choice(letters) for _ in range(size))
    passages = [word(rnd.randint(10, 60)) for _ in range(6)]
    texts = [None, "", "é" * 50, "a" * 90, word(5)]
    for _ in range(n):
        text = "".join(rnd.choice(passages) if rnd.random() < 0.4 else word(rnd.randint(1, 40)) for _ in range(rnd.randint(1, 6)))
        texts.append(text)
        if rnd.random() < 0.5:
            at = rnd.randrange(len(text))
            texts.append(text[:at] + rnd.choice(letters) + text[at + 1:])
        if rnd.random() < 0.2:
            texts += [text] * 3
    return texts


def test_removed_bytes_match_a_count_of_every_string(spark):
    for seed, letters, length, k in ((1, "abcdefghijklmnopqrstuvwxyzéü ", 24, 8), (2, "ab", 24, 6), (3, "abc", 12, 12)):
        texts = _made_up_texts(seed, letters)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).cache()
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, k).collect()}
        assert [got[i] for i in range(len(texts))] == _brute(texts, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_gives_sorted_strings_and_their_common_prefixes():
    rnd = random.Random(4)
    for n in (1, 2, 3, 7):
        runs = [sorted(bytes(rnd.choices(b"ab", k=rnd.randint(0, 9))) for _ in range(rnd.randint(1, 40))) for _ in range(n)]
        coded = [(s.tolist(), rests) for s, rests in map(front_code, runs)]
        merged = list(merge_runs(coded))
        strings = [s for *_, s in merged]
        assert strings == sorted(s for run in runs for s in run)
        for (_, _, _, a), (shared, r, i, b) in zip(merged, merged[1:]):
            common = next((j for j, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared == common and runs[r][i] == b


def test_cut_joins_touching_runs():
    assert cut(b"0123456789", [(6, 6), (0, 1), (3, 3)], 3) == (b"9", 9, 1)
    assert cut(b"0123456789", [], 3) == (b"0123456789", 0, 0)
