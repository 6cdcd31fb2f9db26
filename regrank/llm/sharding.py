"""Sharding in Hilbert-curve order.

Documents are placed in a grid of quantised metadata (source, language,
length), ordered along a Hilbert curve through its cells, and cut into runs of
equal row counts.  Neighbours on the curve are neighbours in every dimension,
so each shard covers a narrow range of each column, and a filter on any of them
skips most files by their column statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import broadcast_if_small, whole_text
from regrank.operators.ranking import global_positions
from regrank.sources.tables import read_table

SHARDS = 24
# Levels per dimension are a power of two with this exponent.
LEVEL_BITS = 6


def curve_steps(dims: int) -> list[int]:
    """Transitions of the Hilbert curve in ``dims`` dimensions.

    A state is the corner where the curve enters a cube and the axis along
    which it leaves.  Entry ``state * 2**dims + corner`` holds, for the subcube
    at that corner, ``next state * 2**dims + its place on the curve``.
    """
    n = 1 << dims

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def turn(x: int, by: int) -> int:  # to the left, within dims bits
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (n - 1)

    def ones(i: int) -> int:  # trailing one bits
        return ((i ^ (i + 1)).bit_length() - 1) % dims

    place = {gray(i): i for i in range(n)}
    steps = []
    for state in range(n * dims):
        corner, axis = divmod(state, dims)
        for cell in range(n):
            w = place[turn(cell ^ corner, -(axis + 1))]
            enter = gray(2 * ((w - 1) // 2)) if w else 0
            leave = 0 if not w else ones(w) if w % 2 else ones(w - 1)
            then = (corner ^ turn(enter, axis + 1)) * dims + (axis + leave + 1) % dims
            steps.append(then * n + w)
    return steps


def hilbert_index(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """Place on the Hilbert curve of a cell given by integer levels from 0 to 2**bits - 1."""
    n = 1 << len(levels)
    corners = F.array(*[
        sum((F.shiftright(x, bit).bitwiseAND(1) * (1 << j) for j, x in enumerate(levels)), F.lit(0)).cast("int")
        for bit in reversed(range(bits))])
    steps = F.array(*[F.lit(s) for s in curve_steps(len(levels))])

    def step(at: Column, corner: Column) -> Column:
        found = F.get(steps, at["state"] * n + corner)
        return F.struct((at["place"] * n + found % n).alias("place"),
                        F.floor(found / n).cast("int").alias("state"))
    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(corners, start, step, lambda at: at["place"])


def _value_levels(df: DataFrame, column: str, bits: int) -> DataFrame:
    """(value, level): the column's distinct values in order, spread evenly over the levels."""
    values = df.select(F.col(column).alias("value")).distinct()
    placed = global_positions(values, [F.col("value").asc_nulls_first()], "place").checkpoint()
    n = max(placed.count(), 1)
    return placed.select(F.col("value").alias(f"__{column}"),
                         F.floor(F.col("place") * (1 << bits) / n).cast("int").alias(f"__{column}_level"))


def shard_rows(df: DataFrame, size: str, names: tuple[str, ...] = ("source", "lang"),
               tie_breaks: tuple[str, ...] = ("doc_id",), shards: int = SHARDS,
               bits: int = LEVEL_BITS) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    Row counts of shards differ by at most one.  The grid's dimensions are the
    order of the values in each of ``names`` and the logarithm of the positive
    number ``size``.  Nulls are ordinary values.  Rows alike in every sort
    column follow their input order, so a value held by a third of all rows
    spreads over tasks and shards.  Columns named shard or slot are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    gridded = df.select(*[F.col(f"`{c}`") for c in kept])
    levels = [F.least(F.floor(2 * F.log2(F.col(size).cast("double"))), F.lit((1 << bits) - 1)).cast("int")]
    for name in names:
        table = broadcast_if_small(_value_levels(gridded, name, bits))
        gridded = gridded.join(table, F.col(name).eqNullSafe(F.col(f"__{name}"))).drop(f"__{name}")
        levels.append(F.col(f"__{name}_level"))
    curved = (gridded.withColumn("__curve", hilbert_index(levels, bits))
              .withColumn("__row", F.monotonically_increasing_id())
              .drop(*[f"__{name}_level" for name in names]))
    order = [F.col(c) for c in ("__curve", *names, *tie_breaks, "__row")]
    placed = global_positions(curved, order, "__place")
    n = F.lit(placed.count())
    shard = F.floor(F.col("__place") * shards / n)
    first = F.ceil(F.col("shard") * n / shards)
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("__place") - first).cast("long"))
            .select(*[F.col(f"`{c}`") for c in kept], "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Stores each shard of :func:`shard_rows` in a Parquet folder of its own, ``shard=N``, in curve order.

    A reader that asks for one shard opens only that folder.
    """
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus 8 for its record."""
    return F.octet_length(whole_text(text)).cast("long") + 8


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", "lang", document_size().alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"))
    placed = shard_rows(docs, "size", tie_breaks=("text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
