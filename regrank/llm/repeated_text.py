"""Removing long repeated strings from a corpus, exactly, by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
elsewhere.  Sorting the suffixes at every byte would move hundreds of bytes for
each, so only suffixes at anchors are sorted.  A string's anchor is the k-byte
piece inside it with the smallest hash; equal strings have the same anchor at
the same distance, so a string can only repeat if its anchor does.

1. All anchors are counted; those whose hash occurs once are dropped.
2. For each remaining anchor the *context* is the text of all strings that
   share it.  Each task sorts the contexts' suffixes from the anchor on, merges
   equal contexts into one entry, and writes the sorted run front-coded: the
   length of the prefix shared with the entry before, and the rest.
3. Runs are dealt by anchor hash and merged with a loser tree that remembers
   shared prefix lengths, so bytes known to be equal are never compared again.
   The merge yields the sorted suffixes and their common prefixes.  A second
   sort, of the bytes before the anchors read backwards, tells which strings
   agree on both sides.
4. What repeats is joined back to the documents by context, and each document
   is cut.

Only strings are compared that share an anchor, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.llm.common import number_rows, whole_text
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

LENGTH = 400
ANCHOR = 64
# Bytes of text hashed at a time; a document is never divided.
CHUNK = 1 << 20
# Bytes of contexts that a task gathers before it writes a run.
RUN_BYTES = 32 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _piece_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of the k bytes from each position on."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, n), out=sums[1:])
    h = (sums[k:] - sums[:-k]) * _powers(_INVERSE, n - k + 1)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_least(values: np.ndarray, w: int) -> np.ndarray:
    """Least of the w values from each position on."""
    n = len(values)
    padded = np.full(-(-n // w) * w, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, w)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - w + 1], ahead[w - 1:n])


def anchors(texts: list[bytes], length: int = LENGTH, k: int = ANCHOR) -> list[np.ndarray]:
    """Columns text number, hash, anchor, first and last start of the strings that share the anchor."""
    out: list[list[np.ndarray]] = [[] for _ in range(5)]
    w, i = length - k + 1, 0
    while i < len(texts):
        held, total = [], 0
        while i < len(texts) and (not held or total + len(texts[i]) <= CHUNK):
            if len(texts[i]) >= length:
                held.append(i)
                total += len(texts[i])
            i += 1
        if not held:
            continue
        lengths = np.array([len(texts[j]) for j in held])
        begins = np.cumsum(lengths) - lengths
        hashes = _piece_hashes(np.frombuffer(b"".join(texts[j] for j in held), np.uint8), k)
        # the top half of the hash chooses; the low bits hold the position, so ties go to the left
        place_bits = np.uint64(max(len(hashes) - 1, 1).bit_length())
        at = np.arange(len(hashes), dtype=np.uint64)
        mask = (np.uint64(1) << place_bits) - np.uint64(1)
        least = _window_least(((hashes >> np.uint64(32)) << place_bits) | at, w)
        chosen = (least & mask).astype(np.int64)
        starts = np.concatenate([np.arange(b, b + n - length + 1) for b, n in zip(begins, lengths)])
        owner = np.repeat(np.arange(len(held)), lengths - length + 1)
        chosen = chosen[starts]
        new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
        last = np.r_[new[1:] - 1, len(starts) - 1]
        base = begins[owner[new]]
        for column, part in zip(out, (np.array(held)[owner[new]], hashes[chosen[new]].view(np.int64),
                                      chosen[new] - base, starts[new] - base, starts[last] - base)):
            column.append(part)
    return [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]


def _anchor_rows(length: int, k: int):
    def run(batches):
        for b in batches:
            ids, texts = b.column("row").to_numpy(), [t.encode("utf-8") for t in b.column("text").to_pylist()]
            who, h, at, first, last = anchors(texts, length, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h), pa.array(ids[who]), *[pa.array(c.astype(np.int32)) for c in (at, first, last)]],
                names=["hash", "row", "at", "first", "last"])
    return run


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, whose first ``known`` bytes are equal."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size], "big") ^ int.from_bytes(y[:size], "big")
            return known + (size - (differ.bit_length() + 7) // 8)
        known += len(x)
    return end


def front_code(entries: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Of sorted strings: the prefix length each shares with the one before, and the rest of it."""
    shared = np.zeros(len(entries), np.int32)
    for i in range(1, len(entries)):
        shared[i] = shared_prefix(entries[i - 1], entries[i])
    return shared, [e[s:] for e, s in zip(entries, shared.tolist())]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """(shared prefix with the string before, run, place in run, string) in sorted order.

    Every contender knows how long a prefix it shares with the last string
    given out.  The longer prefix wins without a look at the strings; at a tie
    the comparison starts behind it.
    """
    strings: list[bytes | None] = [None] * len(runs)
    places = [-1] * len(runs)
    shared = [0] * len(runs)

    def advance(r: int) -> None:
        places[r] += 1
        lengths, rests = runs[r]
        i = places[r]
        if i == len(rests):
            strings[r] = None
        else:
            shared[r] = lengths[i]
            strings[r] = (strings[r] or b"")[:lengths[i]] + rests[i]

    def beats(a: int, b: int) -> bool:
        """Whether run a's string comes first; the loser learns what it shares with the winner."""
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return y is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = shared_prefix(x, y, shared[a])
        first = n == len(x) or (n < len(y) and x[n] < y[n])
        shared[b if first else a] = n
        return first

    size = 1 << max(len(runs) - 1, 0).bit_length()
    losers = [-1] * size
    for r in range(len(runs)):
        advance(r)

    def build(node: int) -> int:
        if node >= size:
            return node - size if node - size < len(runs) else -1
        a, b = build(2 * node), build(2 * node + 1)
        if b < 0 or (a >= 0 and beats(a, b)):
            losers[node] = b
            return a
        losers[node] = a
        return b

    winner = build(1)
    while winner >= 0 and strings[winner] is not None:
        yield shared[winner], winner, places[winner], strings[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            if losers[node] >= 0 and not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def repeated_starts(before: list[bytes], shared: np.ndarray, near: np.ndarray, far: np.ndarray,
                    alone: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings of each context repeat, as rows (context, least distance, greatest distance).

    Contexts are in suffix order, ``shared`` being each suffix's common prefix
    with the one before; ``before`` is the text ahead of the anchor, backwards.
    A string starts some distance d ahead of its anchor, from ``near`` to
    ``far``.  Two are equal if the suffixes share length - d bytes and the
    reversed texts share d.  For one d, suffixes that share enough are
    neighbours, and so are reversed texts, so both classes are running counts.
    """
    n = len(before)
    backwards = sorted(range(n), key=before.__getitem__)
    back = np.zeros(n, np.int32)
    for i in range(1, n):
        back[i] = shared_prefix(before[backwards[i - 1]], before[backwards[i]])
    hit = np.zeros((n, int(far.max(initial=0)) + 2), bool)
    class_ahead, class_back = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for d in range(hit.shape[1] - 1):
        at = np.flatnonzero((near <= d) & (d <= far))
        if not len(at):
            continue
        np.cumsum(shared < length - d, out=class_ahead)
        class_back[backwards] = np.cumsum(back < d)
        keys = class_ahead[at] * (n + 1) + class_back[at]
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        hit[at, d] = (count[which] > 1) | ~alone[at]
    edge = np.diff(np.pad(hit, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    who, first = np.nonzero(edge == 1)
    return np.stack([who, first, np.nonzero(edge == -1)[1] - 1], 1)


def _context_id(text: bytes, ahead: int) -> bytes:
    return hashlib.blake2b(text, digest_size=16, salt=ahead.to_bytes(4, "little")).digest()


def _contexts(batch, length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(row, anchor, hash, bytes ahead of the anchor, text) of each context of (row, text, marks)."""
    for row, text, marks in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), batch.column("marks")):
        data, fields = text.encode("utf-8"), marks.values
        for h, at, first, last in zip(*[fields.field(f).to_pylist() for f in ("hash", "at", "first", "last")]):
            yield row, at, h, at - first, at - last, data[first:last + length]


def _sorted_runs(length: int, buckets: int):
    """Front-coded runs, one row for each bucket of anchor hashes."""
    names = ["bucket", "shared", "rests", "before", "far", "near", "count", "ids"]

    def write(found: dict) -> Iterator[pa.RecordBatch]:
        dealt: dict[int, list] = {}
        for key, (h, far, near, text, count) in found.items():
            dealt.setdefault(h % buckets, []).append((text[far:], text[:far][::-1], far, near, count, key))
        for bucket, entries in dealt.items():
            entries.sort()
            suffixes, before, far, near, count, ids = map(list, zip(*entries))
            shared, rests = front_code(suffixes)
            values = [bucket, shared.tolist(), rests, before, far, near, count, ids]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=names)

    ints, blobs = pa.list_(pa.int32()), pa.list_(pa.binary())
    kinds = [pa.int64(), ints, blobs, blobs, ints, ints, pa.list_(pa.int64()), blobs]

    def run(batches):
        found, size = {}, 0
        for b in batches:
            for _, _, h, far, near, text in _contexts(b, length):
                key = _context_id(text, far)
                if key in found:
                    found[key][4] += 1
                else:
                    found[key] = [h, far, near, text, 1]
                    size += len(text) + 300
            if size > RUN_BYTES:
                yield from write(found)
                found, size = {}, 0
        yield from write(found)
    return run


def _merge_bucket(length: int):
    def run(table: pa.Table) -> pa.Table:
        column = {n: table.column(n).to_pylist() for n in table.column_names if n != "bucket"}
        ids, before, far, near, count, shared = [], [], [], [], [], []
        for common, r, i, _ in merge_runs(list(zip(column["shared"], column["rests"]))):
            ids.append(column["ids"][r][i])
            before.append(column["before"][r][i])
            far.append(column["far"][r][i])
            near.append(column["near"][r][i])
            count.append(column["count"][r][i])
            shared.append(common)
        hits = repeated_starts(before, np.array(shared, np.int32), np.array(near), np.array(far),
                               np.array(count) == 1, length)
        rows = {(ids[w], a, b) for w, a, b in hits.tolist()}
        parts = list(zip(*rows)) if rows else [[], [], []]
        return pa.Table.from_arrays([pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.int32()),
                                     pa.array(parts[2], pa.int32())], names=["context", "least", "most"])
    return run


def _owners(length: int):
    def run(batches):
        for b in batches:
            rows = [(_context_id(text, far), row, at) for row, at, _, far, _, text in _contexts(b, length)]
            parts = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.int64()),
                                              pa.array(parts[2], pa.int32())], names=["context", "row", "at"])
    return run


def cut(data: bytes, starts: list[tuple[int, int]], length: int = LENGTH) -> tuple[bytes, int, int]:
    """(what is left, bytes removed, runs removed) when strings start at every position of ``starts``' ranges."""
    runs: list[list[int]] = []
    for first, last in sorted(starts):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([first, last + length])
    edges = [0, *[e for run in runs for e in run], len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(data) - len(kept), len(runs)


def _cut_rows(length: int):
    def run(batches):
        for b in batches:
            out = []
            for text, ranges in zip(b.column("text").to_pylist(), b.column("ranges").to_pylist()):
                data = text.encode("utf-8")
                kept, removed, runs = cut(data, [(r["first"], r["last"]) for r in ranges or ()], length)
                out.append((len(data), removed, runs, kept))
            parts = list(zip(*out)) if out else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *[pa.array(p, pa.int64()) for p in parts[:3]], pa.array(parts[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """The rows whose hash occurs more than once.

    A hash that holds over a thousandth of all rows needs no join to be
    known as repeated, and would put all its rows into one task.  There are
    fewer than a thousand such hashes, so they are listed; the rest are joined.
    """
    counts = found.groupBy("hash").agg(F.count("*").alias("n"))
    often = F.col("hash").isin([r.hash for r in counts.where(
        (F.col("n") > 1) & (F.col("n") > found.count() / 1000)).select("hash").collect()])
    return found.where(often).unionByName(found.where(~often).join(counts.where("n > 1").select("hash"), "hash"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, k: int = ANCHOR) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs`` (doc_id, text).

    ``kept`` is what is left of the text's UTF-8 bytes; it may begin or end
    within a character.  A null text counts as empty.  A string repeats if it
    starts at two places of the corpus, in one document or in two, also where
    they overlap.  ``docs`` is read twice and must give its rows in the same
    order each time, as a stored table does.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_rows(docs.select("doc_id", whole_text().alias("text")))
    found = numbered.mapInArrow(_anchor_rows(length, k), "hash long, row long, at int, first int, last int").checkpoint()
    marks = (_repeated_anchors(found).groupBy("row")
             .agg(F.collect_list(F.struct("hash", "at", "first", "last")).alias("marks")))
    # all columns are kept up to each reader, so that one exchange of the texts serves the three of them
    rows = numbered.repartition(parts, "row")
    marked = rows.join(marks, "row")
    runs = marked.mapInArrow(
        _sorted_runs(length, 4 * parts),
        "bucket long, shared array<int>, rests array<binary>, before array<binary>, far array<int>, near array<int>, "
        "count array<long>, ids array<binary>")
    repeats = runs.groupBy("bucket").applyInArrow(_merge_bucket(length), "context binary, least int, most int")
    owners = marked.mapInArrow(_owners(length), "context binary, row long, at int")
    ranges = (owners.join(repeats, "context").groupBy("row")
              .agg(F.collect_list(F.struct((F.col("at") - F.col("most")).alias("first"),
                                           (F.col("at") - F.col("least")).alias("last"))).alias("ranges")))
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                           T.StructField("kept", T.BinaryType())])
    return rows.join(ranges, "row", "left").mapInArrow(_cut_rows(length), schema)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats a 400-byte string found elsewhere, and the checksum and length of the rest."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.octet_length("kept").cast("long").alias("n_kept"))
