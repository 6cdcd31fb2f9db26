"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Merging a word pair by pair is slow, and rarely needed.  The longest token that
fits is taken again and again as a guess.  A guess is right exactly if every
token is what merging makes of its own characters, which is known beforehand,
and no merge would have crossed a border between two neighbours.  The second is
tested for all distinct neighbours at once by undoing their merges, latest
first.  Only the words that fail are merged step by step.

A tokenizer that drops white space treats every text between blanks alone, so
each distinct one is encoded once per batch.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.llm.common import by_size, whole_text
from regrank.sources.tables import read_table

FILE = "word_bpe_49k.json"
# Bytes of text encoded at a time; a document is never divided.
CHUNK = 8 << 20
# Words up to this many characters are merged together, longer ones alone.
SHORT = 48
# Pieces cut into words in one call.
TOGETHER = 1 << 16
NEVER = np.iinfo(np.int64).max
# Stands behind each word while tokens are guessed; no word holds it.
END = "\n"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def picked(owner: np.ndarray, values: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each owner in ``which``, one after the other, and how many each has; ``owner`` is sorted."""
    sizes = np.bincount(owner, minlength=int(which.max(initial=-1)) + 1)
    starts, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)], sizes


class WordTokenizer:
    """A byte-pair tokenizer whose tokens never cross white space, from its JSON settings.

    Normalising and cutting into words are left to the tokenizers library, so
    that letters and digits are told apart by the same Unicode tables; tokens
    are found here.
    """

    def __init__(self, settings: str):
        self.settings = settings
        parsed = json.loads(settings)
        model, self.special = parsed["model"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max([*self.vocabulary.values(), *self.special.values()]) + 1
        made = np.array([self.vocabulary[a + b] for a, b in merges])
        first, second = (np.array([self.vocabulary[m[i]] for m in merges]) for i in (0, 1))
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank = np.full(self.size, -1)
        self.left[made], self.right[made], self.rank[made] = first, second, np.arange(len(merges))
        keys = first * self.size + second
        order = np.argsort(keys)
        self.keys, self.key_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        plain = (parsed["normalizer"] and parsed["pre_tokenizer"] and not parsed.get("truncation")
                 and not parsed.get("padding") and not model.get("byte_fallback")
                 and not model.get("continuing_subword_prefix") and not model.get("dropout")
                 and not any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"]
                             for t in parsed["added_tokens"]))
        parts_first = (self.rank[first] < np.arange(len(merges))) & (self.rank[second] < np.arange(len(merges)))
        if not plain or len(np.unique(made)) < len(made) or not parts_first.all() or self.words(" a\t b ") != ["a", "b"]:
            raise ValueError("only byte-pair tokenizers that drop white space and make each token by one merge are supported")
        self.made = made
        single = [[self.vocabulary.get(chr(c) + end, -1) for c in range(0x180)] for end in ("", self.suffix)]
        self.letters = np.array(single, np.int64)  # tokens of single characters, inside a word and at its end
        # tokens that merging makes of their own characters: only these may be guessed
        whole = np.ones(self.size, bool)
        whole[made] = self.compatible(first, second, np.arange(len(merges)))
        while True:
            sound = whole & whole[self.left] & whole[self.right]
            if (sound == whole).all():
                break
            whole = sound
        self.guesses = ahocorasick.Automaton()
        for text, i in self.vocabulary.items():
            if whole[i]:
                self.guesses.add_word(text.removesuffix(self.suffix) + END if text.endswith(self.suffix) else text, i)
        self.guesses.add_word(END, -1)
        self.guesses.make_automaton()

    @cached_property
    def library(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.settings)

    @cached_property
    def merge_of(self) -> dict[int, tuple[int, int]]:
        """Pair key -> (rank, token made)."""
        ranks = self.key_ranks[:-1]
        return dict(zip(self.keys[:-1].tolist(), zip(ranks.tolist(), self.made[ranks].tolist())))

    @cached_property
    def texts(self) -> pa.Array:
        """Token texts by id."""
        out: list[str | None] = [None] * self.size
        for text, i in [*self.vocabulary.items(), *self.special.items()]:
            out[i] = text
        return pa.array(out, pa.string())

    def words(self, text: str) -> list[str]:
        """The normalised words of a text, a character for each byte."""
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank under ``limit`` crosses the border when a and b are made side by side.

        The later made of the two tokens at the border is undone again and
        again.  Each pair met on the way stood there until that merge, so a
        merge of an earlier rank would have joined it.  Of equal merges the
        left one comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.broadcast_to(limit, a.shape).copy()
        fine = np.ones(len(a), bool)
        at = np.arange(len(a))
        while len(at):
            x, y = a[at], b[at]
            key = x * self.size + y
            place = np.searchsorted(self.keys, key)
            crossed = (self.keys[place] == key) & (self.key_ranks[place] < limit[at])
            fine[at[crossed]] = False
            made_x, made_y = self.rank[x], self.rank[y]
            undo_x = made_x > made_y
            a[at] = np.where(undo_x, self.right[x], x)
            b[at] = np.where(undo_x, y, self.left[y])
            limit[at] = np.where(undo_x, made_x, made_y + 1)
            at = at[~crossed & (np.maximum(made_x, made_y) >= 0)]
        return fine

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, token) of the longest fitting tokens, from the left; token -1 where a word's end fits none."""
        text = "".join([w + END for w in words])
        found = np.array(list(self.guesses.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(END)
        return (np.cumsum(ends) - ends)[found[:, 0]], found[:, 1]

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, token) of each word's tokens by merging; every round merges one pair of each word."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words], np.int64)
        owner, tokens = np.repeat(np.arange(len(words)), sizes), self.letters[0][text]
        last = np.cumsum(sizes) - 1
        tokens[last] = self.letters[1][text[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(owner):
            place = np.arange(len(owner))
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            key = np.append(tokens[:-1] * self.size + tokens[1:], -1)
            found = np.searchsorted(self.keys, key)
            fits = (self.keys[found] == key) & np.append(owner[1:] == owner[:-1], False)
            # the lowest rank of each word, leftmost among equals
            best = np.minimum.reduceat(np.where(fits, self.key_ranks[found] * len(owner) + place, NEVER), first)
            whole = np.repeat(best == NEVER, np.diff(np.append(first, len(owner))))
            done.append((owner[whole], tokens[whole]))
            best = best[best != NEVER]
            at = best % len(owner)
            tokens[at] = self.made[best // len(owner)]
            stays = ~whole
            stays[at + 1] = False
            owner, tokens = owner[stays], tokens[stays]
        owner, tokens = (np.concatenate(c) for c in zip(*done)) if done else (owner, tokens)
        order = np.argsort(owner, kind="stable")
        return owner[order], tokens[order]

    def merge(self, word: str) -> list[int]:
        """The word's tokens by merging, lowest rank first and leftmost among equals."""
        tokens = [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + self.suffix]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merge_of, size = self.merge_of, self.size
        waiting = [(*merge_of[k], i, i + 1, k) for i in range(len(tokens) - 1)
                   if (k := tokens[i] * size + tokens[i + 1]) in merge_of]
        waiting = [(rank, i, made, k) for rank, made, i, _, k in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, i, made, k = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] < 0 or j == len(tokens) or tokens[i] * size + tokens[j] != k:
                continue  # one of the two has gone into another token
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < len(tokens) and (k := tokens[p] * size + tokens[q]) in merge_of:
                    rank, made = merge_of[k]
                    heapq.heappush(waiting, (rank, p, made, k))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, token): guessed, verified, and merged where the guess fails."""
        owner, tokens = self.guess(words)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inside] * self.size + tokens[inside + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.zeros(len(words), bool)
        failed[owner[inside[~fine]]] = failed[owner[tokens < 0]] = True
        long = {i: self.merge(words[i]) for i in np.flatnonzero(failed).tolist() if len(words[i]) > SHORT}
        short = np.array([i for i in np.flatnonzero(failed).tolist() if 0 < len(words[i]) <= SHORT], np.int64)
        merged, theirs = self.merge_all([words[i] for i in short.tolist()])
        right = ~failed[owner]
        owner = np.concatenate([owner[right], short[merged], *[np.full(len(t), i) for i, t in long.items()]])
        tokens = np.concatenate([tokens[right], theirs, *long.values()]).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return owner[order], tokens[order]

    def cut(self, pieces: list[str]) -> tuple[np.ndarray, list[str]]:
        """(piece number, word) of texts without ASCII blanks; special tokens in them stand behind an END."""
        special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        plain, owner, words = [], [], []
        for i, piece in enumerate(pieces):
            if piece.split() == [piece] and not special.search(piece):
                plain.append(i)
                continue
            at = 0
            for m in special.finditer(piece):
                words += [*self.words(piece[at:m.start()]), END + m.group()]
                at = m.end()
            words += self.words(piece[at:])
            owner += [i] * (len(words) - len(owner))
        owners = [np.array(owner, np.int64)]
        # pieces without any kind of blank share one call, and are told apart again by the blanks between them
        for k in range(0, len(plain), TOGETHER):
            some = plain[k:k + TOGETHER]
            together = self.library.normalizer.normalize_str(" ".join([pieces[i] for i in some]))
            begins = np.cumsum([0] + [len(p) + 1 for p in together.split(" ")])
            found = self.library.pre_tokenizer.pre_tokenize_str(together)
            places = np.fromiter((span[0] for _, span in found), np.int64, len(found))
            words += [w for w, _ in found]
            owners.append(np.array(some)[np.searchsorted(begins, places, side="right") - 1])
        return np.concatenate(owners), words

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(piece number, token) of texts without ASCII blanks."""
        piece, words = self.cut(pieces)
        order = np.argsort(piece, kind="stable")
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        owner, tokens = self.encode_words(["" if w.startswith(END) else w for w in distinct])
        for i, w in enumerate(distinct):
            if w.startswith(END):
                at = np.searchsorted(owner, i)
                owner, tokens = np.insert(owner, at, i), np.insert(tokens, at, self.special[w[1:]])
        tokens, sizes = picked(owner, tokens, coded.indices.to_numpy()[order])
        return np.repeat(piece[order], sizes), tokens

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text as little-endian 32-bit numbers."""
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.flatten().dictionary_encode()
        tokens, sizes = picked(*self.encode_pieces(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        tokens, ends = tokens.astype("<u4"), np.append(0, np.cumsum(sizes))
        borders = ends[np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))]
        return [tokens[a:b] for a, b in zip(borders[:-1], borders[1:])]

    def decode(self, ids: list[np.ndarray]) -> pa.Array:
        """Each sequence's tokens, joined by a space."""
        flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int64)
        borders = pa.array(np.cumsum([0] + [len(i) for i in ids]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(borders, self.texts.take(pa.array(flat))), " ")


@lru_cache(maxsize=2)
def _tokenizer(settings: str) -> WordTokenizer:
    return WordTokenizer(settings)


def _settings(df: DataFrame, path: str | None):
    """The tokenizer file, read here and sent to the executors once."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, path: str | None = None, decode: bool = False) -> DataFrame:
    """(doc_id, tokens) per row of ``docs`` (doc_id, text), tokens being packed little-endian 32-bit ids.

    ``path`` is a JSON file of the tokenizers library.  No special tokens are
    added; those written in a text are encoded as such.  A null text counts as
    empty, and an empty one has no tokens.  Repeated rows are encoded each.
    With ``decode`` comes what :func:`decode_tokens` makes of the tokens.
    """
    settings = _settings(docs, path)

    def run(batches):
        tokenizer = _tokenizer(settings.value)
        for batch in batches:
            for part in by_size(batch, "text", CHUNK):
                ids = tokenizer.encode(part.column("text"))
                columns = [part.column("doc_id"), pa.array([t.tobytes() for t in ids], pa.binary())]
                if decode:
                    columns.append(tokenizer.decode(ids))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "decoded"][:len(columns)])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("tokens", T.BinaryType()),
                           *[T.StructField("decoded", T.StringType())] * decode])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, tokens) with ``decoded``, the tokens' own texts joined by a space.

    Word ends stay marked and special tokens are kept, as the file names no
    decoder.  Null tokens give an empty text.
    """
    settings = _settings(encoded, path)

    def run(batches):
        tokenizer = _tokenizer(settings.value)
        for batch in batches:
            for part in by_size(batch, "tokens", CHUNK):
                decoded = tokenizer.decode([np.frombuffer(t or b"", "<u4") for t in part.column("tokens").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["tokens"], T.StructField("decoded", T.StringType())])
    return encoded.select("doc_id", "tokens").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of tokens and the checksums of its ids and of the text they decode to."""
    coded = encode_texts(read_table(spark, root, "documents"), decode=True)
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
