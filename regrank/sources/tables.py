"""Reading the raw tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables the jobs read, by name.
RAW_TABLES = (
    "bank_complaint_extracts",
    "ombudsman_records",
    "consortium_complaint_extracts",
    "bank_irregularity_rows",
    "consortium_irregularity_rows",
    "conglomerate_complaint_rows",
    "irregularity_catalog_rows",
    "landed_files",
    "api_responses",
    "methodology_documents",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """Column ``name`` if the frame has it, else a typed NULL (layouts drift)."""
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast(dtype)
