"""Raw tables with every published column.

Each set of sources, a CSV feed or one type of downloaded file, gets one table
with the union of all headers, so that a column that appears in a later layout
is never lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.plans.raw import now_iso
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources import api, files
from regrank.sources.delimited import explode_delimited, other_columns
from regrank.sources.tables import read_table

FILE_TYPES = (files.CATALOG, files.BANK_IRREGULARITIES, files.CONSORTIUM_IRREGULARITIES, files.CONGLOMERATE,
              files.CONSORTIUM_COMPLAINTS, files.BANK_COMPLAINTS)
LINEAGE = ("_origem", "_data_carga")


def csv_sources(responses: DataFrame, listing: DataFrame, load_time: str) -> Iterator[tuple[str, DataFrame]]:
    """(name of the set, its sources with ``body`` and lineage) for each feed and file type."""
    for feed, bodies in ((api.BANK_FEED, api.ok_bodies(responses, api.BANK_FEED)),
                         (api.CONSORTIUM_FEED, api.consortium_bodies(responses, api.consortium_periods(responses)))):
        yield f"api_{feed}", bodies.select("body", F.col("request_id").cast("string").alias("_origem"),
                                           F.col("requested_at").cast("string").alias("_data_carga"))
    typed = files.with_type(listing)
    for kind in FILE_TYPES:
        yield kind, typed.where(F.col("tipo_detectado") == kind).select(
            F.col("content").alias("body"), F.col("path").alias("_origem"), F.lit(load_time).alias("_data_carga"))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column of a raw table: rows, filled values, distinct ones, and the years that have any."""
    columns = [c for c in table.columns if c not in LINEAGE]
    year = F.expr("try_cast(trim(ano) AS int)") if "ano" in columns else F.lit(None).cast("int")
    cells = table.select(year.alias("__ano"), *columns).unpivot(["__ano"], columns, "coluna", "valor")
    filled = F.trim("valor") != ""
    counted = cells.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if(filled).alias("preenchidas"),
        F.count_distinct(F.when(filled, F.col("valor"))).alias("distintos"),
        F.min(F.when(filled, F.col("__ano"))).alias("ano_min"), F.max(F.when(filled, F.col("__ano"))).alias("ano_max"))
    # a table without rows still has its columns
    names = table.sparkSession.createDataFrame([(c,) for c in columns], "coluna string")
    return names.join(counted, "coluna", "left").fillna(0, ["linhas", "preenchidas", "distintos"])


def rebuild_layouts(spark: SparkSession, responses: DataFrame, listing: DataFrame, out_root: str,
                    load_time: str) -> DataFrame:
    """Writes one raw table per set of sources and returns the column profiles of what was written."""
    profiles = []
    for name, sources in csv_sources(responses, listing, load_time):
        columns = other_columns(sources, "body", ())
        if columns:
            write_table(explode_delimited(sources, "body", columns, keep=LINEAGE), out_root, name)
            profiles.append(column_profile(read_table(spark, out_root, name)).select(F.lit(name).alias("conjunto"), "*"))
    if not profiles:
        return spark.createDataFrame([], "conjunto string, coluna string, linhas bigint, preenchidas bigint, "
                                         "distintos bigint, ano_min int, ano_max int")
    return reduce(DataFrame.unionByName, profiles)


def full_layout_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the raw tables with all their columns in a fresh folder and shows how each column is filled."""
    return rebuild_layouts(spark, read_table(spark, root, "api_responses"), read_table(spark, root, "landed_files"),
                           work_folder(spark, "layouts"), now_iso())
