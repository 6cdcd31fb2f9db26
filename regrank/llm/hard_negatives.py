"""Mining hard negatives: for anchor and positive, the closest rows of other labels that are not too close.

Every row stores its angles to a few reference directions.  By the triangle
inequality the angle between two rows lies between the difference and the sum
of their angles to any reference, so cosine and, with both lengths, score are
known within bounds before a product is taken.  The bounds carry a margin for
rounding.  Only rows whose bounds reach into a wanted window are scored, in
integers.

Rows are sorted by label, nearest reference and angle, and cut into buckets.
The bounds also hold for whole buckets, so an anchor is sent only to buckets
that may hold a partner.  A task keeps one bucket and lets the anchors pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regrank.llm.vector_search import exact_products
from regrank.operators.ranking import global_positions

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these hundredths of its positive's score.
SHARE = (30, 90)
# Reference directions, chosen far from each other among this many rows.
REFERENCES = 8
SAMPLE = 1024
BUCKET_ROWS = 16384
# Neighbouring buckets share their bounds where there are more than this many.
SPANS = 1024
MARGIN = 1e-7


def labelled_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector, size): vector = floor(scale * component), size its length.

    Rows with a null id, label, vector or component or with a component that
    isn't finite are left out, as are empty vectors.  Rows equal in all of these count once.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    return (df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
            .select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("vector"))
            .dropDuplicates().withColumn("size", size))


def stacked(vectors: list, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, longer ones are cut to ``width``."""
    width = width or max(map(len, vectors), default=1)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v[:width]
    return out


def reference_directions(rows: DataFrame, n: int = REFERENCES, sample: int = SAMPLE) -> np.ndarray:
    """Up to ``n`` unit vectors, each the sampled row farthest from those before."""
    drawn = rows.where("size > 0").orderBy(F.xxhash64("vec_id"), "vec_id", "label", "vector").limit(sample)
    held = stacked([r.vector for r in drawn.select("vector").collect()])
    if not len(held):
        return np.ones((1, 1))
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    chosen = [0]
    closest = held @ held[0]
    while len(chosen) < min(n, len(held)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, held @ held[chosen[-1]])
    return held[chosen]


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    def run(batches):
        for b in batches:
            size = b.column("size").to_numpy()
            vectors = stacked(b.column("vector").to_pylist(), references.shape[1])
            cosines = vectors @ references.T / np.where(size > 0, size, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            near = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(list(angles), pa.list_(pa.float64())), pa.array(near, pa.int32()),
                 pa.array(angles[np.arange(len(near)), near])], [*b.schema.names, "angles", "near", "angle"])
    return rows.mapInArrow(run, "vec_id long, label string, vector array<long>, size double, angles array<double>, near int, "
                                "angle double")


@dataclass
class Group:
    """Angles and lengths of rows or of buckets, each as a range."""

    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def scores(self, angles: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products with a vector of these angles and this length."""
        near = np.maximum(np.maximum(angles - self.high, self.low - angles), 0).max(1)
        opposite = np.pi - angles
        far = np.where(self.high < opposite, angles + self.high,
                       np.where(self.low > opposite, 2 * np.pi - angles - self.low, np.pi)).min(1)
        margin = MARGIN * size * self.most + MARGIN
        down, up = np.cos(far), np.cos(np.minimum(near, np.pi))
        return (size * np.where(down < 0, self.most, self.least) * down - margin,
                size * np.where(up > 0, self.most, self.least) * up + margin)


class Bucket(Group):
    """The rows that a task keeps while anchors pass."""

    def __init__(self, rows: pa.Table):
        self.place, self.vec_id = rows.column("place").to_numpy(), rows.column("vec_id").to_numpy()
        self.label = np.array(rows.column("label").to_pylist(), object)
        self.vectors = stacked(rows.column("vector").to_pylist())
        size, angles = rows.column("size").to_numpy(), np.array(rows.column("angles").to_pylist())
        super().__init__(angles, angles, size, size)

    def products(self, at: np.ndarray, anchor: dict) -> np.ndarray:
        vector = stacked([anchor["vector"]], self.vectors.shape[1])[0]
        return exact_products(self.vectors[at], vector, anchor["size"] * self.most.max())


def closest_alike(bucket: Bucket, anchor: dict, k: int) -> list[tuple]:
    """(anchor, place, vec_id, score) of the anchor's ``k`` best rows of its own label."""
    at = np.flatnonzero((bucket.label == anchor["label"]) & (bucket.place != anchor["place"]))
    if not len(at):
        return []
    low, high = (b[at] for b in bucket.scores(np.array(anchor["angles"]), anchor["size"]))
    least = -np.inf if anchor["least"] is None else anchor["least"]
    if len(at) > k:
        least = max(least, np.partition(low, len(at) - k)[len(at) - k])
    at = at[high >= least]
    scores = bucket.products(at, anchor)
    best = np.lexsort((bucket.place[at], bucket.vec_id[at], ~scores))[:k]
    return [(anchor["place"], *r) for r in zip(bucket.place[at[best]].tolist(), bucket.vec_id[at[best]].tolist(),
                                               scores[best].tolist())]


def within_windows(bucket: Bucket, anchor: dict, k: int) -> list[tuple]:
    """(anchor, positive, place, vec_id, score) of the ``k`` best rows of other labels in each positive's window."""
    low, high = bucket.scores(np.array(anchor["angles"]), anchor["size"])
    reached = np.zeros(len(low), bool)
    for w in anchor["windows"]:
        reached |= (high >= w["low"]) & (low <= w["high"])
    at = np.flatnonzero(reached & (bucket.label != anchor["label"]))
    scores = bucket.products(at, anchor) if len(at) else np.zeros(0, np.int64)
    order = np.lexsort((bucket.place[at], bucket.vec_id[at], ~scores))
    at, scores = at[order], scores[order]
    out = []
    for w in anchor["windows"]:
        inside = np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))[:k]
        out += [(anchor["place"], w["positive"], *r) for r in zip(bucket.place[at[inside]].tolist(),
                                                                  bucket.vec_id[at[inside]].tolist(), scores[inside].tolist())]
    return out


def _meet(rows: DataFrame, anchors: DataFrame, answer, k: int, names: list[str]) -> DataFrame:
    """``answer(bucket, anchor, k)`` for every bucket and each anchor sent to it; all columns are numbers."""
    both = (rows.withColumn("asks", F.lit(False))
            .unionByName(anchors.withColumn("asks", F.lit(True)), allowMissingColumns=True))

    def run(batches):
        number, parts, bucket = None, [], None
        for batch in batches:
            key = batch.column("bucket").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for a, b in zip(edges[:-1], edges[1:]):
                part = batch.slice(a, b - a)
                if not len(part):
                    continue
                if key[a] % 2 == 0:  # rows come before the anchors of their bucket
                    if number != key[a] // 2:
                        number, parts = key[a] // 2, []
                    parts.append(part)
                    bucket = None
                elif number == key[a] // 2:
                    bucket = bucket or Bucket(pa.Table.from_batches(parts))
                    found = [r for anchor in part.to_pylist() for r in answer(bucket, anchor, k)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                                     [pa.array([], pa.int64()) for _ in names], names)

    return (both.repartition("bucket").sortWithinPartitions("bucket", "asks")
            .mapInArrow(run, ", ".join(f"{n} long" for n in names)))


def _spans(rows: DataFrame, references: int, buckets: int) -> tuple[int, Group, np.ndarray, np.ndarray]:
    """Buckets per span, and the spans' bounds, first and last labels; there are at most SPANS."""
    each = -(-buckets // SPANS)
    angle = [F.col("angles")[r] for r in range(references)]
    found = rows.groupBy(F.floor(F.col("bucket") / each).alias("span")).agg(
        F.array(*map(F.min, angle)).alias("low"), F.array(*map(F.max, angle)).alias("high"), F.min("size").alias("least"),
        F.max("size").alias("most"), F.min("label").alias("first"), F.max("label").alias("last")).orderBy("span").collect()
    group = Group(*(np.array([r[c] for r in found], float) for c in ("low", "high", "least", "most")))
    return each, group, *(np.array([r[c] for r in found], object) for c in ("first", "last"))


def _send(anchors: DataFrame, spans, wanted) -> DataFrame:
    """A row of ``anchors`` for each bucket of the spans for which ``wanted(anchor, spans' bounds, labels)`` is true."""
    each, group, first, last = spans

    def run(batches):
        for batch in batches:
            chosen = []
            for anchor in batch.to_pylist():
                low, high = group.scores(np.array(anchor["angles"]), anchor["size"])
                chosen.append(np.flatnonzero(wanted(anchor, low, high, first, last)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in anchors.schema)
    sent = anchors.mapInArrow(run, fields + ", spans array<bigint>").withColumn("span", F.explode("spans"))
    bucket = F.explode(F.sequence(F.col("span") * each, F.col("span") * each + each - 1))
    return sent.withColumn("bucket", bucket).drop("span", "spans")


def _may_hold_positive(anchor, low, high, first, last):
    least = -np.inf if anchor["least"] is None else anchor["least"]
    return (first <= anchor["label"]) & (last >= anchor["label"]) & (high >= least)


def _may_hold_negative(anchor, low, high, first, last):
    reached = np.zeros(len(low), bool)
    for w in anchor["windows"]:
        reached |= (high >= w["low"]) & (low <= w["high"])
    return reached & ((first != anchor["label"]) | (last != anchor["label"]))


def _best(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "vec_id", "place")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   share: tuple[int, int] = SHARE, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    Scores are inner products of ``floor(scale * component)``.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For
    each, the ``negatives`` best rows of other labels are given whose score is
    at least ``share[0]`` and at most ``share[1]`` hundredths of the
    positive's.  Higher scores come first, then smaller ids.  See
    :func:`labelled_vectors` for the rows that take part; a shorter vector
    counts as ending in zeros.
    """
    plain = labelled_vectors(embeddings.select("vec_id", "label", "embedding"), scale)
    references = reference_directions(plain)
    order = [F.col(c) for c in ("label", "near", "angle", "vec_id")]
    rows = (global_positions(_with_angles(plain, references), order, "place")
            .withColumn("bucket", F.floor(F.col("place") / BUCKET_ROWS)).drop("near", "angle"))
    spans = _spans(rows, len(references), (rows.agg(F.max("bucket")).first()[0] or 0) + 1)
    anchors = rows.where(is_anchor)

    # the anchor's own bucket gives a first threshold for all others
    names = ["anchor", "place", "vec_id", "score"]
    own = _meet(rows, anchors.withColumn("least", F.lit(None).cast("double")), closest_alike, positives, names).checkpoint()
    least = (own.groupBy("anchor").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n"))
             .select(F.col("anchor").alias("place"), F.when(F.col("n") >= positives, F.col("least")).alias("least")))
    home = F.col("bucket") != F.col("home")
    others = _send(anchors.withColumnRenamed("bucket", "home").join(least, "place", "left"), spans, _may_hold_positive).where(home)
    found = _best(own.union(_meet(rows, others.drop("home"), closest_alike, positives, names)), ["anchor"], positives)
    found = found.select("anchor", F.col("place").alias("positive"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")).checkpoint()

    low, high = (F.col("positive_score").cast("decimal(20,0)") * s for s in share)
    window = F.struct("positive", F.ceil(low / 100).cast("double").alias("low"), F.floor(high / 100).cast("double").alias("high"))
    windows = found.groupBy(F.col("anchor").alias("place")).agg(F.collect_list(window).alias("windows"))
    asking = _send(anchors.drop("bucket").join(windows, "place"), spans, _may_hold_negative)
    best = _best(_meet(rows, asking, within_windows, negatives, ["anchor", "positive", "place", "vec_id", "score"]),
                 ["anchor", "positive"], negatives)
    return (best.join(found, ["anchor", "positive"])
            .join(anchors.select(F.col("place").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
