"""Row counts of the raw tables, continuing past tables that cannot be read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regrank.sources.tables import RAW_TABLES, read_table

CENSUS_SCHEMA = T.StructType([
    T.StructField("tabela", T.StringType(), False),
    T.StructField("registros", T.LongType(), True),
    T.StructField("erro", T.StringType(), True),
])


def census(spark: SparkSession, root: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """One row per table: its row count, or NULL and the error when it cannot be read.

    Each table is counted in its own job (a Parquet count reads only footers),
    so a missing or corrupt table is reported without failing the others.
    """
    rows = []
    for name in tables:
        try:
            rows.append((name, read_table(spark, root, name).count(), None))
        except Exception as exc:  # a missing or unreadable table is reported, not fatal
            rows.append((name, None, f"{type(exc).__name__}: {exc}".strip()))
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every raw table."""
    return census(spark, root)
