"""Merging new raw bank complaint rows into the stored typed table.

The typed table is a folder of Parquet rows partitioned by ``ano`` and
``trimestre``.  A merge reads the quarters that its batch touches, keeps per
business key the row with the latest load time and, on ties, the greatest raw
values, and overwrites just these partitions.  Spark first writes them aside, so
a merge that fails before its commit leaves the table as it was.  The merged
rows also stay in the checkpoint folder until the session's clean-up.

Each stored row carries the ordering values of its raw source row
(``_ordem``), so later merges compare new rows with old ones exactly as a full
rebuild would.  Merging the same batch again changes no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from regrank.functions import first_char_int, trimmed
from regrank.operators.dedup import latest_per_key
from regrank.plans.silver import type_bank_complaints
from regrank.session import ensure_checkpoint_dir, work_folder
from regrank.sources.tables import read_table

ORDER_COL = "_ordem"
KEY = ("ano", "trimestre", "instituicao_financeira")
PARTITIONS = ("ano", "trimestre")


def ordering(raw: DataFrame) -> Column:
    """What decides between rows of a key: load time, then the raw columns as text in table order."""
    rest = [F.col(f"`{c}`").cast("string") for c in raw.columns if c != "data_carga"]
    return F.struct(F.col("data_carga").cast("timestamp").alias("ts"), F.array(*rest).alias("raw"))


def typed_with_order(raw: DataFrame) -> DataFrame:
    """Typed rows of a raw batch, one per business key, each with its ordering values.
    """
    keys = [trimmed("ano").cast("int"), first_char_int("trimestre"), trimmed("instituicao_financeira")]
    best = latest_per_key(raw.withColumn(ORDER_COL, ordering(raw)), keys, [F.col(ORDER_COL)])
    return type_bank_complaints(best, extra=(F.col(ORDER_COL),))


def merge_typed(spark: SparkSession, table_path: str, incoming: DataFrame) -> None:
    """Upserts typed rows with their ordering values; one merge runs at a time."""
    ensure_checkpoint_dir(spark)
    incoming = incoming.checkpoint()
    # there are four quarters a year, however large the table
    touched = [F.col("ano").eqNullSafe(F.lit(r.ano)) & F.col("trimestre").eqNullSafe(F.lit(r.trimestre))
               for r in incoming.select(*PARTITIONS).distinct().collect()]
    if not touched:
        return
    stored = stored_rows(spark, table_path, incoming.schema).where(reduce(Column.__or__, touched))
    merged = latest_per_key(incoming.unionByName(stored), [F.col(k) for k in KEY], [F.col(ORDER_COL)]).checkpoint()
    # in key order a task writes into few quarters; otherwise each would add a small file to every one
    (merged.repartitionByRange(*KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(table_path))


def merge_complaints(spark: SparkSession, table_path: str, raw_batch: DataFrame) -> None:
    """Upserts a batch of raw bank complaint rows into the typed table at ``table_path``."""
    merge_typed(spark, table_path, typed_with_order(raw_batch))


def stored_rows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The stored rows; none before the first merge."""
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_complaints(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored typed table in its usual column order (ordering values dropped)."""
    df = spark.read.parquet(table_path)
    return df.select(*[F.col(c).cast("int") if c in PARTITIONS else F.col(c) for c in type_bank_complaints_columns()
                       if c in df.columns])


def type_bank_complaints_columns() -> list[str]:
    """Column names of the typed bank complaint table."""
    from regrank.plans.silver import BANK_COMPLAINT_COUNTS
    return (["ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "indice"]
            + list(BANK_COMPLAINT_COUNTS.values())
            + ["ano_extracao", "periodo_extracao", "tipo_instituicao", "data_carga"])


def silver_complaints_upsert(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Typed complaints built by merging a later batch into a table of earlier loads.

    The batch is the raw rows loaded at or after ``cutoff`` (by default the
    median load time); the table first holds the typed earlier rows.  The
    batch is merged twice to show the merge is idempotent.  The result equals
    the typed table built from all rows at once.
    """
    raw = read_table(spark, root, "bank_complaint_extracts")
    ts = F.col("data_carga").cast("timestamp")
    if cutoff is None:
        row = raw.agg(F.percentile_approx(F.unix_micros(ts), 0.5).alias("m")).first()
        cut = F.timestamp_micros(F.lit(row["m"])) if row["m"] is not None else F.current_timestamp()
    else:
        cut = F.lit(cutoff).cast("timestamp")
    table = work_folder(spark, "typed-complaints")
    merge_complaints(spark, table, raw.where(ts < cut))
    batch = raw.where(ts >= cut)
    merge_complaints(spark, table, batch)
    merge_complaints(spark, table, batch)
    return read_complaints(spark, table)
