"""Where figures come from: published versions of complaint figures, and the rows of every downloaded file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.plans import silver
from regrank.plans.gold import complaint_volume
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources.tables import read_table


def versions_of(typed: DataFrame) -> DataFrame:
    """Every version of an institution's quarterly figures, with the time it was valid.

    ``typed`` has all loads of a quarter.  Loads that repeat the figures before
    them add no version; figures that return later are a new one.  If one load
    repeats a key, its greatest figures count.
    """
    key = ["ano", "trimestre", "instituicao_financeira"]
    figures = ["qtd_reclamacoes", "qtd_total_clientes_ccs_scr", "indice"]
    loads = (typed.withColumn("qtd_reclamacoes", complaint_volume(typed)).groupBy(*key, "data_carga")
             .agg(F.max(F.struct(*figures)).alias("estado")))
    in_time = Window.partitionBy(*key).orderBy("data_carga")
    changes = (loads.withColumn("antes", F.lag("estado").over(in_time))
               .where(~F.col("estado").eqNullSafe(F.col("antes"))))
    return changes.select(*key, F.row_number().over(in_time).alias("versao"), "estado.*",
                          F.col("data_carga").alias("valido_desde"), F.lead("data_carga").over(in_time).alias("valido_ate"))


def complaint_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the published versions of each institution's quarterly complaint figures in a fresh folder and returns them."""
    out = work_folder(spark, "history")
    typed = silver.type_bank_complaints(read_table(spark, root, "bank_complaint_extracts"))
    write_table(versions_of(typed), out, "complaint_version_history")
    return read_table(spark, out, "complaint_version_history")


def balance_of(raw: DataFrame, key: list[Column]) -> DataFrame:
    """Rows of each file: kept, replaced by a later file, or repeated within the file.

    A key belongs to the latest file that has it.  Rows are counted per file
    and key first, so a key is compared once per file, however often it repeats.
    """
    names = [f"__k{i}" for i in range(len(key))]
    counted = (raw.groupBy(*[k.alias(n) for k, n in zip(key, names)], "_arquivo_origem", "_data_carga")
               .agg(F.count(F.lit(1)).alias("n")))
    latest = Window.partitionBy(*names).orderBy(
        F.col("_data_carga").cast("timestamp").desc(), F.col("_arquivo_origem").desc(), F.col("_data_carga").desc())
    owned = counted.withColumn("dono", F.row_number().over(latest) == 1)
    return (owned.groupBy(F.col("_arquivo_origem").alias("arquivo_origem"), F.col("_data_carga").alias("data_carga"))
            .agg(F.sum("n").alias("linhas"), F.count_if("dono").alias("mantidas"),
                 F.count_if(~F.col("dono")).alias("substituidas"), (F.sum("n") - F.count("n")).alias("repetidas")))


def file_row_balance(spark: SparkSession, root: str) -> DataFrame:
    """What became of every row of the downloaded files."""
    parts = []
    for table in silver.FILE_KEYS:
        raw = read_table(spark, root, table)
        parts.append(balance_of(raw, silver.file_key(raw, table)).select(F.lit(table).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, parts)
