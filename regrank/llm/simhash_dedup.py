"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first, so exact copies cost one row per task.
Two fingerprints that differ in at most ``radius`` bits agree on all but
``radius`` of ``radius + 4`` bit blocks; every choice of four blocks therefore
forms shards that together hold every such pair, and no shard holds much more
than close relatives.  Each shard's fingerprints go into a BK-tree (children
keyed by their distance to the parent) and a search follows only the edges
within the radius.  A tree is built where its shard lies, because neither its
size nor the number of shards is bounded and so neither may be broadcast.
Within a shard only links that join two groups are kept, so a family of n
variants yields fewer than n links, and components are found over those.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import number_rows
from regrank.operators.components import star_components
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of their hashes set it.

    ASCII capitals count as small letters.  A text shorter than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, stops = (ends - [len(w) + 1 for w in words]).tolist(), (ends[width - 1:] - 1).tolist() or [len(line)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)),
                         np.uint64, len(stops))
    # 16-bit blocks of shingles keep the unpacked bits small for very long texts
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "little")


def _fingerprints(width: int):
    def run(batches):
        for b in batches:
            found = np.array([fingerprint(t, width) for t in b.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found)], names=["doc_id", "fp"])
    return run


def document_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of (doc_id, text); fp is the fingerprint as a signed long."""
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("fp")).schema
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(width), schema)


class BKTree:
    """Fingerprints by Hamming distance; a child's key is its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def near(self, x: int, radius: int) -> list[int]:
        """Stored fingerprints within ``radius`` bits of ``x``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            value, children = open_nodes.pop()
            d = (value ^ x).bit_count()
            if d <= radius:
                found.append(value)
            for edge in range(max(d - radius, 0), d + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found

    def add(self, x: int) -> None:
        if self.root is None:
            self.root = (x, {})
            return
        value, children = self.root
        while (d := (value ^ x).bit_count()):
            if d not in children:
                children[d] = (x, {})
                return
            value, children = children[d]


def _shard_links(radius: int):
    """Links of each shard, from batches of (shard, mask, fp) sorted by shard."""
    def run(batches):
        shard, tree, group = None, BKTree(), {}

        def root_of(x):
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for b in batches:
            n = b.num_rows
            if not n:
                continue
            keys = np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()], 1)
            same = np.ones(n + 1, bool)  # the neighbours outside the batch may belong to its first or last shard
            same[1:n] = (keys[1:] == keys[:-1]).all(1)
            at = np.flatnonzero(same[:-1] | same[1:])
            left, right = [], []
            for key, fp in zip(map(tuple, keys[at].tolist()), b.column(2).to_numpy()[at].view(np.uint64).tolist()):
                if key != shard:
                    shard, tree, group = key, BKTree(), {}
                group[fp] = fp
                for other in tree.near(fp, radius):
                    p, q = root_of(fp), root_of(other)
                    if p != q:
                        group[p] = q
                        left.append(fp)
                        right.append(other)
                tree.add(fp)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (left, right)], names=["a", "b"])
    return run


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of one another.

    ``fingerprints`` has distinct values in column fp.
    """
    blocks = radius + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), 4):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    sharded = (fingerprints.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
               .select(F.col("fp").bitwiseAND(F.col("mask")).alias("shard"), "mask", "fp"))
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sharded.repartition(parts, "shard", "mask").sortWithinPartitions("shard", "mask")
            .mapInArrow(_shard_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id reachable.  Null and empty texts share
    fingerprint 0.  A null doc_id keeps its row and never names a component
    that has another id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = document_fingerprints(docs, width).checkpoint()
    classes = printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = star_components(near_links(classes.select("fp"), radius))
    grouped = (classes.join(linked, F.col("fp") == F.col("node"), "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(named, "component").select("fp", "component_id")
    return printed.join(by_print, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Of rows that repeat that doc_id one is kept; a group without any doc_id keeps one row.
    """
    at = "__row"
    numbered = number_rows(docs, at)
    keyed = numbered.select(F.struct("doc_id", at).alias("doc_id"), "text")
    # the id is null-last and unique per row, so each group names exactly one row
    ordered = keyed.select(F.struct(F.col("doc_id.doc_id").isNull().alias("unnamed"), F.col("doc_id.doc_id").alias("id"),
                                    F.col(f"doc_id.{at}").alias("row")).alias("doc_id"), "text")
    kept = near_duplicates(ordered, width, radius).where("doc_id = component_id").select(F.col("doc_id.row").alias(at))
    return numbered.join(kept, at, "left_semi").drop(at)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
