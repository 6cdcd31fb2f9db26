"""Which new count column continues a dropped one, judged by the values.

When a layout changes, a measure often lives on under another name.  Columns
that hold the same measure have similar distributions, so every dropped column
is compared with every added one by the largest gap between their cumulative
shares (the Kolmogorov-Smirnov distance).  All cumulative counts come from one
sorted table with a row per distinct value, however many rows the table has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.functions import parse_count
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

TABLES = ("bank_complaint_extracts", "bank_irregularity_rows")
COUNT_PREFIX = "quantidade_"
SCHEMA = "coluna_antiga string, coluna_nova string, distancia double, proposta boolean"


def replaced_and_new(counts: DataFrame, columns: list[str]) -> tuple[list[str], list[str]]:
    """Columns filled in some year but not in the last, and columns filled in the last year but not in the first."""
    years = (counts.where("ano IS NOT NULL").groupBy("ano")
             .agg(*[F.count(c).alias(c) for c in columns]).orderBy("ano").collect())
    if not years:
        return [], []
    dropped = [c for c in columns if not years[-1][c] and any(y[c] for y in years)]
    return dropped, [c for c in columns if years[-1][c] and not years[0][c]]


def cumulative_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Per distinct value, how many counts of each column are at most that value."""
    ensure_checkpoint_dir(counts.sparkSession)
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = counts.unpivot([], columns, "coluna", "valor").where("valor IS NOT NULL").groupBy("coluna", "valor").count()
    values = cells.groupBy("valor").agg(*[F.sum(F.when(F.col("coluna") == c, F.col("count")).otherwise(0)).alias(c) for c in columns])
    placed = (values.repartitionByRange(parts, "valor").withColumn("parte", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("parte").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("parte").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "parte", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"antes_{c}") for c in columns])
    within = Window.partitionBy("parte").orderBy("valor")
    return (placed.select("parte", "valor", *[F.sum(c).over(within).alias(c) for c in columns]).join(F.broadcast(starts), "parte")
            .select("valor", *[(F.col(c) + F.col(f"antes_{c}")).alias(c) for c in columns]))


def match_columns(raw: DataFrame) -> DataFrame:
    """(coluna_antiga, coluna_nova, distancia, proposta) for each pair of a dropped and an added count column.

    A pair is proposed if each is the other's nearest.  A table without rows,
    or without a dropped or an added column, gives none.
    """
    columns = [c for c in raw.columns if c.startswith(COUNT_PREFIX)]
    counts = raw.select(F.trim("ano").try_cast("int").alias("ano"), *[parse_count(c).alias(c) for c in columns])
    dropped, added = replaced_and_new(counts, columns) if columns else ([], [])
    if not dropped or not added:
        return raw.sparkSession.createDataFrame([], SCHEMA)
    used = [*dropped, *added]
    upto = cumulative_counts(counts, used)
    totals = upto.agg(*[F.max(c).alias(c) for c in used]).first()
    gaps = [F.struct(F.lit(a).alias("coluna_antiga"), F.lit(b).alias("coluna_nova"),
                     F.max(F.abs(F.col(a) / totals[a] - F.col(b) / totals[b])).alias("distancia")) for a in dropped for b in added]
    pairs = upto.agg(F.array(*gaps).alias("pares")).select(F.inline("pares"))
    nearest_new = F.row_number().over(Window.partitionBy("coluna_antiga").orderBy("distancia", "coluna_nova"))
    nearest_old = F.row_number().over(Window.partitionBy("coluna_nova").orderBy("distancia", "coluna_antiga"))
    return (pairs.withColumns({"__n": nearest_new, "__o": nearest_old})
            .withColumn("proposta", (F.col("__n") == 1) & (F.col("__o") == 1)).drop("__n", "__o"))


def layout_column_matches(spark: SparkSession, root: str) -> DataFrame:
    """Proposed continuations of dropped count columns in the bank complaint and irregularity tables."""
    return reduce(DataFrame.unionByName, [match_columns(read_table(spark, root, t)).select(F.lit(t).alias("tabela"), "*") for t in TABLES])
