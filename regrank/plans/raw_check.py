"""Figures on which downloaded files and the API disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions import first_char_int, parse_count, parse_grouped_decimal, trimmed
from regrank.plans import silver
from regrank.sources import files
from regrank.sources.delimited import explode_delimited
from regrank.sources.tables import read_table

KEY = ["ano", "trimestre", "instituicao_financeira"]
VALUE = "decimal(21,2)"


def file_figures(listing: DataFrame) -> DataFrame:
    """(ano, trimestre, instituicao_financeira, medida, valor, path) of every figure in the bank complaint files."""
    rows = explode_delimited(files.files_of_type(listing, files.BANK_COMPLAINTS), "content", files.BANK_COMPLAINT_FILE_COLUMNS, keep=["path"])
    counts = {dst: parse_count(src).cast(VALUE) for src, dst in silver.BANK_COMPLAINT_COUNTS.items()}
    typed = rows.select(trimmed("ano").try_cast("int").alias("ano"), first_char_int("trimestre").alias("trimestre"),
                        trimmed("instituicao_financeira").alias("instituicao_financeira"), "path",
                        parse_grouped_decimal("indice").cast(VALUE).alias("indice"), *[c.alias(n) for n, c in counts.items()])
    return typed.unpivot([*KEY, "path"], ["indice", *counts], "medida", "valor").where("valor IS NOT NULL")


def differences(figures: DataFrame, typed: DataFrame) -> DataFrame:
    """Matched keys and measures for which no file has the value of ``typed``, the table loaded from the API.

    Keys with a null part match nothing.  A measure that no file has isn't compared.
    """
    measures = ["indice", *silver.BANK_COMPLAINT_COUNTS.values()]
    loaded = (typed.select(*KEY, *[F.col(m).cast(VALUE).alias(m) for m in measures])
              .unpivot(KEY, measures, "medida", "valor_api"))
    found = figures.groupBy(*KEY, "medida").agg(F.array_sort(F.collect_set("valor")).alias("valores_arquivo"),
                                                F.count_distinct("path").alias("arquivos"))
    agreed = F.coalesce(F.array_contains("valores_arquivo", F.col("valor_api")), F.lit(False))
    return found.join(loaded, [*KEY, "medida"]).where(~agreed).select(*KEY, "medida", "valor_api", "valores_arquivo", "arquivos")


def file_api_value_differences(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded bank complaint figures that contradict the loaded ones."""
    return differences(file_figures(read_table(spark, root, "landed_files")), silver.silver_bank_complaints(spark, root))
