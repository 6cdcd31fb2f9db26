"""Byte-pair encoding against the tokenizers library, word by word and as a job."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regrank.llm import bpe

# made up to hold every kind of blank, letters that change length when lowered, and special tokens
TEXTS = ["", "  ", "<|endoftext|>", "<|endoftext|>x<|startoftext|>", "a<|EndOfText|>b<|endof text|>", "Café ĲΣΑΣ İstanbul é ẞ ﬁ",
         "　全角　文字 x y\x85z", "a\x00b\x1fc", "x" * 5000, "ab" * 3000 + " 'S it'LL don't", "👩‍👩‍👧 😀😀",
         "１２３ ٣٤ ½ 2024", "́ ́a", "</w> a</w>", "the the the of"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        return bpe.WordTokenizer(f.read())


def _library_ids(tokenizer, text):
    return tokenizer.library.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library_on_random_texts(tokenizer):
    rnd = random.Random(3)
    parts = [*"abcdetsinorh'.,!0 9\t\nÉΣσß日😀İ", "the", "ing ", "tion", "́", " ", "<|endoftext|>"]
    texts = TEXTS + ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(1500)]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert ids.tolist() == _library_ids(tokenizer, text), text
        assert tokenizer.encode(pa.array([text]))[0].tolist() == ids.tolist()


def test_verification_accepts_exactly_the_right_guesses(tokenizer):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("etaoinshr", k=rnd.randint(1, 9))) for _ in range(2000)]
    owner, tokens = tokenizer.guess(words)
    for i, word in enumerate(words):
        guess = tokens[owner == i]
        right = tokenizer.merge(word)
        accepted = (guess >= 0).all() and tokenizer.compatible(guess[:-1], guess[1:]).all()
        assert accepted == (guess.tolist() == right)
    assert 0.05 < np.mean([tokens[owner == i].tolist() == tokenizer.merge(w) for i, w in enumerate(words)]) < 0.95


def test_merging_together_equals_merging_alone(tokenizer):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("aaetoinshr'!", k=rnd.randint(1, 60))) for _ in range(500)] + ["a" * 33, "aa", "b"]
    owner, tokens = tokenizer.merge_all(words)
    for i, word in enumerate(words):
        assert tokens[owner == i].tolist() == tokenizer.merge(word)
    assert len(tokenizer.merge_all([])[0]) == 0


def test_encode_and_decode_jobs(spark, tokenizer):
    rows = [(i, t, "clash", 1) for i, t in enumerate([*TEXTS, None])] + [(0, "", "clash", 1), (None, "one two", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, decoded int").repartition(3)
    coded = bpe.decode_tokens(bpe.encode_texts(docs)).collect()
    assert len(coded) == len(rows)
    want = {(i, t or "") for i, t, _, _ in rows}
    texts = {i: t for i, t in want}
    for r in coded:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert ids == _library_ids(tokenizer, texts[r.doc_id])
        assert r.decoded == tokenizer.library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_tokens(bpe.encode_texts(docs.where(F.lit(False)))).count() == 0
    both = bpe.encode_texts(docs, decode=True).collect()
    assert sorted(map(repr, both)) == sorted(map(repr, coded))
    nothing = spark.createDataFrame([(1, None)], "doc_id long, tokens binary")
    assert bpe.decode_tokens(nothing).first().decoded == ""


def test_other_kinds_of_tokenizer_are_refused():
    path = bpe.tokenizer_path().replace(bpe.FILE, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f, pytest.raises(ValueError, match="drop white space"):
        bpe.WordTokenizer(f.read())
