"""Row numbering within groups, balanced however large a group is.

Rankings in this domain are ``1..n`` positions inside a period (or inside an
institution's period) by a measure, with explicit tie-breakers so the order
is total.  A plain ``row_number()`` window sends every row of a group to one
task; when one institution or one quarter holds a large share of all rows,
that task becomes the whole job.

:func:`global_positions` therefore range-partitions the rows on the complete
sort key, so that a large group spreads over many tasks, and numbers them
across partitions: each row's place in its partition plus the row counts of
the partitions before it.  :func:`number_rows` subtracts the first position of
the row's group.  Everything is a DataFrame operation; the only broadcast is
one row of counts per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regrank.session import ensure_checkpoint_dir

_PID = "__partition"
_AT = "__place"
_POS = "__position"
_FIRST = "__first"


def global_positions(df: DataFrame, order_by: Sequence[Column], out: str) -> DataFrame:
    """Adds ``out`` = 0..n-1 over the whole frame, in ``order_by`` order.

    The sorted rows are checkpointed, so the numbering survives lost
    executors and repeats exactly.  Rows equal in every sort column get
    adjacent positions in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id is the partition number above 33 bits of place
    placed = (df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
              .checkpoint(eager=True)
              .withColumn(_AT, F.monotonically_increasing_id())
              .withColumn(_PID, F.shiftright(_AT, 33)))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
              .select(_PID, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_FIRST)))
    place = F.col(_AT).bitwiseAND((1 << 33) - 1)
    return (placed.join(F.broadcast(starts), _PID)
            .select(*[F.col(f"`{c}`") for c in df.columns], (place + F.col(_FIRST)).alias(out)))


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                out: str) -> DataFrame:
    """Adds ``out`` = 1..n within each ``partition_by`` group, in ``order_by`` order.

    ``order_by`` should make the order total (add tie-breakers); rows that
    still tie are identical in every sort column.
    """
    order = [F.col(f"`{c}`").asc_nulls_first() for c in partition_by] + list(order_by)
    placed = global_positions(df, order, _POS)
    keys = [F.col(f"`{c}`") for c in partition_by]
    first = placed.groupBy(*[k.alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.min(_POS).alias(_FIRST))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & k.eqNullSafe(F.col(f"__k{i}"))
    joined = placed.join(first, same) if keys else placed.withColumn(_FIRST, F.lit(0))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col(_POS) - F.col(_FIRST) + 1).cast("int").alias(out))


def number_rows_multi(df: DataFrame, partition_by: Sequence[str],
                      orders: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Several numberings over the same groups."""
    for out, order in orders.items():
        df = number_rows(df, partition_by, order, out)
    return df


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    n: int, out: str) -> DataFrame:
    """Rows numbered ``<= n`` within each group.

    A filter on the row number lets Spark keep only the best ``n`` rows per
    group on each map task before the shuffle, so hot groups stay cheap.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by \
        else Window.orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)
