"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length and cut into buckets of similar length.  For a
query whose k-th best score so far is t, a vector in a bucket can only matter
if its cosine with the query is at least t / (query length * greatest length in
the bucket).  Above 1 the bucket is skipped; a low value prunes by length, a
high one by the range that each of the query's largest coordinates leaves to a
vector at that cosine.  What remains is multiplied out exactly.

Buckets that are too short for a query are found before anything is sent: a
query goes to the buckets long enough for it, and a bucket to the blocks of
queries that still need it.  Among vectors of one length, that is all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.operators.ranking import global_positions
from regrank.sources.tables import read_table

SCALE = 1024
# Vectors per bucket and queries per block: one task holds one of each.
BUCKET_ROWS = 8192
QUERY_ROWS = 4096
# From this local cosine on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.5
COORDINATES = 4
# Greatest lengths of that many buckets, evenly apart, tell which ones a query can skip.
LENGTH_STEPS = 1024
SLACK = 1 - 1e-9


def whole_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector, length) with vector = floor(scale * component), as doubles without fractions.

    Rows without an id, a vector or a component, and rows with an infinite
    component or NaN, are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
            .select("vec_id", scaled.alias("vector")).withColumn("length", length))


def exact_products(rows: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """Integer inner products; ``reach`` bounds their size. Beyond 64 bits they stop at the ends of the range."""
    if reach < 2 ** 52:
        return (rows @ query).astype(np.int64)
    wide = [sum(int(a) * int(b) for a, b in zip(r, query)) for r in rows]
    return np.array([min(max(s, -2 ** 63), 2 ** 63 - 1) for s in wide], np.int64)


def candidates(rows: np.ndarray, lengths: np.ndarray, query: np.ndarray, q: float, least: float) -> np.ndarray:
    """Places in a bucket (longest first) that may score ``least`` or more with a query of length ``q``."""
    if least <= 0 or not len(rows):
        return np.arange(len(rows))
    cosine = least / (q * lengths[0]) * SLACK if q * lengths[0] else np.inf
    if cosine > 1:
        return np.zeros(0, int)
    at = np.arange(np.searchsorted(-lengths, -least / q * SLACK, side="right"))
    if cosine >= COORDINATE_COSINE:
        spread = np.arccos(cosine)
        for c in np.argsort(-np.abs(query))[:COORDINATES]:
            angle = np.arccos(np.clip(query[c] / q, -1, 1))  # between the query and the axis
            low, high = np.cos(min(angle + spread, np.pi)), np.cos(max(angle - spread, 0))
            share = rows[at, c] / lengths[at]
            at = at[(share >= low - 1e-9) & (share <= high + 1e-9)]
    return at


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by([("length", "descending")])
            ids, lengths = vectors.column("vec_id").to_numpy(), vectors.column("length").to_numpy()
            rows = [np.asarray(v, float) for v in vectors.column("vector").to_pylist()]
            widths = np.array([len(r) for r in rows])
            by_width = {w: (at, np.stack([rows[i] for i in at])) for w in np.unique(widths)
                        for at in [np.flatnonzero(widths == w)]}
            for qid, query, q, least in zip(*[queries.column(c).to_pylist() for c in ("query_id", "query", "size", "least")]):
                query = np.asarray(query, float)
                if len(query) not in by_width:
                    continue
                at, held = by_width[len(query)]
                near = candidates(held, lengths[at], query, q, least or 0)
                near = near[ids[at[near]] != qid]
                scores = exact_products(held[near], query, q * lengths[at[0]])
                best = np.lexsort((ids[at[near]], ~scores))[:k]  # ~ turns the order round without overflow
                for column, part in zip(out, (np.full(len(best), qid), ids[at[near[best]]], scores[best])):
                    column.append(part)
        return pa.Table.from_arrays([pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64())
                                     for c in out], schema=schema)
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _in_blocks(queries: DataFrame, order: list[str]) -> DataFrame:
    """``queries`` with a ``block`` of ``QUERY_ROWS`` neighbours in ``order``."""
    return (global_positions(queries, [F.col(c) for c in order], "place")
            .withColumn("block", F.floor(F.col("place") / QUERY_ROWS)).drop("place").checkpoint())


def _last_bucket(bucketed: DataFrame, buckets: int) -> Column:
    """The last bucket that may hold a vector long enough for a query of length ``size`` to score ``least``."""
    step = -(-buckets // LENGTH_STEPS)
    heads = bucketed.where(F.col("bucket") % step == 0).groupBy("bucket").agg(F.max("length").alias("longest"))
    longest = F.array(*[F.lit(r.longest) for r in heads.orderBy("bucket").collect()]).cast("array<double>")
    enough = F.size(F.filter(longest, lambda n: n * F.col("size") >= F.col("least") * SLACK))
    return (F.when(F.coalesce(F.col("least"), F.lit(0.0)) <= 0, buckets - 1)
            .otherwise(F.least(enough * step, F.lit(buckets)) - 1).cast("long"))


def _from_to(first: int, last: str | Column) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.col(last) if isinstance(last, str) else last))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best among all ``vectors`` but those of its own id.

    Both frames come from :func:`whole_vectors`.  Ties go to the smaller
    vec_id.  Only vectors of the query's dimension take part.  Query rows that
    repeat an id and a vector count once.
    """
    schema = "query_id long, vec_id long, score long"
    bucketed = (global_positions(vectors, [F.col("length").desc(), F.col("vec_id")], "place")
                .withColumn("bucket", F.floor(F.col("place") / BUCKET_ROWS)).drop("place").checkpoint())
    asking = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("size"))
    blocked = _in_blocks(asking.dropDuplicates(["query_id", "query"]), ["query_id"])
    buckets = (bucketed.agg(F.max("bucket")).first()[0] or 0) + 1
    blocks = (blocked.agg(F.max("block")).first()[0] or 0) + 1

    def search(asked: DataFrame, held: DataFrame) -> DataFrame:
        return asked.groupBy("block", "bucket").cogroup(held.groupBy("block", "bucket")).applyInArrow(_search(k), schema)

    # the longest vectors give every query a first threshold
    first = search(blocked.withColumns({"bucket": F.lit(0).cast("long"), "least": F.lit(None).cast("double")}),
                   bucketed.where("bucket = 0").withColumn("block", _from_to(0, F.lit(blocks - 1).cast("long")))).checkpoint()
    if buckets == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    least = (first.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n"))
             .where(F.col("n") >= k).select("query_id", "least"))
    # queries that reach equally far share a block, so that a block needs few buckets beyond those of its members
    reaching = (blocked.drop("block").join(least, "query_id", "left").withColumn("last", _last_bucket(bucketed, buckets))
                .where("last > 0"))
    rest = _in_blocks(reaching, ["last", "query_id"])
    needed = (rest.groupBy(F.col("block").alias("to")).agg(F.max("last").alias("last"))
              .select(F.col("to").alias("block"), _from_to(1, "last").alias("bucket")))
    found = first.union(search(rest.withColumn("bucket", _from_to(1, "last")), bucketed.join(needed, "bucket")))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth embedding."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
