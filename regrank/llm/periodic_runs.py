"""Finding passages that repeat themselves back to back, and cutting them to one copy.

A run is a stretch of words that keeps a period of q words at least four times
over and cannot be made longer.  All runs of a text are found exactly:

1. The words are compressed again and again, each time first every block of
   equal symbols into one symbol, then every pair of neighbours whose first is
   drawn to the left and second to the right.  Equal stretches are compressed
   alike but for their edges, so the levels form a grammar in which two places
   are compared by climbing while they agree and descending where they part.
2. A run of period q covers four neighbours of the grid 0, q, 2q, ..., which
   hold the same word.  Such places are candidates; all grids together have
   n log n points.
3. Each candidate is extended to both sides by the grammar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.llm.common import by_size, whole_text

# A run holds its period this often, and this many words.
TIMES = 4
LEAST = 6
# Bytes of text searched at a time; a document is never divided.
CHUNK = 4 << 20
# Candidates extended at a time.
CANDIDATES = 1 << 19


@dataclass
class Level:
    """One sequence of the grammar, and which symbol of the next one covers each of its symbols."""

    symbols: np.ndarray
    blocks: bool = False  # whether the next sequence joins equal symbols, not pairs
    parent: np.ndarray | None = None
    first: np.ndarray | None = None  # first symbol under each parent, and the end

    def flipped(self) -> Level:
        if self.parent is None:
            return Level(self.symbols[::-1])
        return Level(self.symbols[::-1], self.blocks, len(self.first) - 2 - self.parent[::-1],
                     len(self.symbols) - self.first[::-1])

    def step(self, x: np.ndarray, y: np.ndarray) -> np.ndarray | int:
        """How many equal symbols follow from the equal symbols at x and y, as far as is seen at once."""
        if not self.blocks:
            return 1
        return np.minimum(self.first[self.parent[x] + 1] - x, self.first[self.parent[y] + 1] - y)


def compress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a sequence, up to the level where no symbol occurs twice."""
    draw = np.random.default_rng(0)
    levels = [Level(pd.factorize(symbols)[0])]
    blocks = True
    while True:
        held = levels[-1].symbols
        kinds = int(held.max(initial=-1)) + 1
        if kinds == len(held):
            return levels
        if blocks:
            starts = np.append(True, held[1:] != held[:-1])
        else:
            right = draw.integers(0, 2, kinds, np.int8)[held]
            starts = np.append(True, right[1:] <= right[:-1])
        first = np.append(np.flatnonzero(starts), len(held))
        if len(first) <= len(held):
            width = np.diff(first)
            second = width if blocks else np.where(width > 1, held[np.minimum(first[:-1] + 1, len(held) - 1)] + 1, 0)
            levels[-1].blocks, levels[-1].first, levels[-1].parent = blocks, first, np.cumsum(starts) - 1
            levels.append(Level(pd.factorize(held[first[:-1]].astype(np.int64) * (len(held) + 1) + second)[0]))
        blocks = not blocks


def common_length(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from each place of ``i`` on equal those from ``j`` on; the last word must occur once."""
    a, b = i.copy(), j.copy()
    at = np.arange(len(a))
    parted = []
    for level in levels[:-1]:
        x, y = a[at], b[at]
        same = level.symbols[x] == level.symbols[y]
        inside = same & ((level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y))
        step = np.where(inside, level.step(x, y), 0)
        x, y = x + step, y + step
        up = same & (level.first[level.parent[x]] == x) & (level.first[level.parent[y]] == y)
        a[at], b[at] = np.where(up, level.parent[x], x), np.where(up, level.parent[y], y)
        parted.append(at[~up])
        at = at[up]
    for n in range(len(levels) - 1, -1, -1):
        level = levels[n]
        if n < len(levels) - 1:
            a[at], b[at] = level.first[a[at]], level.first[b[at]]
            at = np.append(at, parted[n])
            going = at
            while len(going):
                x, y = a[going], b[going]
                same = level.symbols[x] == level.symbols[y]
                going, x, y = going[same], x[same], y[same]
                step = level.step(x, y)
                a[going], b[going] = x + step, y + step
    return a - i


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence that begins and ends with a word occurring once.

    ``longest`` bounds the length of a run.
    """
    ahead = compress(words)
    back = [level.flipped() for level in ahead]
    found = np.zeros((0, 3), np.int64)
    # for each word the end and period of a run that holds it
    cover_end, cover_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)

    def extend(at: np.ndarray, period: np.ndarray) -> None:
        nonlocal found
        # inside a run whose period divides this one, nothing new begins
        new = (at + period >= cover_end[at]) | (period % cover_period[at] != 0)
        at, period = at[new], period[new]
        end = at + period + common_length(ahead, at, at + period)
        start = at - common_length(back, len(words) - at, len(words) - at - period)
        runs = np.stack([start, end, period], 1)[end - start >= np.maximum(LEAST, TIMES * period)]
        both = np.concatenate([found, runs])
        both = both[np.lexsort(both.T[[2, 1, 0]])]
        found = both[np.append(True, (both[1:, :2] != both[:-1, :2]).any(1))[:len(both)]]
        for a, b, p in np.unique(runs, axis=0).tolist():
            cover_end[a:b], cover_period[a:b] = b, p

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held, last = 0, longest // TIMES
    for period in range(1, last + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if len(at):
            waiting.append((at, np.full(len(at), period)))
            held += len(at)
        if waiting and (held >= CANDIDATES or period & (period - 1) == 0 or period == last):
            places, periods = (np.concatenate(c) for c in zip(*waiting))
            for k in range(0, held, CANDIDATES):
                extend(places[k:k + CANDIDATES], periods[k:k + CANDIDATES])
            waiting, held = [], 0
    return found


def _search(texts: pa.Array) -> tuple[list[list[dict]], pa.Array]:
    """Runs of each text, and the texts without the later copies of their runs."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # blanks at the ends leave empty words
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[real]
    words = words.filter(pa.array(real)).dictionary_encode()
    counts = np.bincount(owner, minlength=len(texts))
    # before, between and behind the texts stands a word of its own
    begins = np.cumsum(counts + 1) - counts
    line = np.empty(len(owner) + len(texts) + 1, np.int64)
    edges = np.append(0, begins + counts)
    line[edges] = len(words.dictionary) + np.arange(len(edges))
    place = np.arange(len(owner)) + owner + 1
    line[place] = words.indices.to_numpy()
    runs = find_runs(line, int(counts.max(initial=0)))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    for t, (start, end, period), begin in zip(text.tolist(), runs.tolist(), begins[text].tolist()):
        out[t].append({"start": start - begin, "length": end - start, "period": period})
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[place] == 0
    borders = np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(texts))))
    left = words.dictionary.take(words.indices.filter(pa.array(kept)))
    return out, pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), left), " ")


RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and smallest period in words, by start and
    period.  ``collapsed`` holds the words outside the later copies of all
    runs, joined by one space.  A null text counts as empty and has no runs.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            for part in by_size(batch, "text", CHUNK):
                runs, collapsed = _search(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), collapsed],
                                                 ["doc_id", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema)


def _checksum(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
                    _checksum(F.array_join(lines, "")).alias("runs_sha256"), _checksum(F.col("collapsed")).alias("collapsed_sha256")))
