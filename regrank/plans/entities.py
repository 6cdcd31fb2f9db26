"""Institution entities: name variants grouped across datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions.text import CONGLOMERATE_MARKER
from regrank.operators.components import connected_components
from regrank.plans import gold, silver
from regrank.sources.tables import read_table

# Tables whose institution names are grouped.
NAME_SOURCES = ("bank_complaint_extracts", "ombudsman_records", "bank_irregularity_rows")


def comparable_name(name: Column) -> Column:
    """Name with every conglomerate marker removed, case-folded, spaces collapsed."""
    no_marker = F.replace(name, F.lit(CONGLOMERATE_MARKER), F.lit(""))
    return F.trim(F.regexp_replace(F.lower(no_marker), " +", " "))


def name_links(rows: DataFrame, name_col: str = "instituicao_financeira", tax_col: str = "cnpj_if") -> DataFrame:
    """(node, key) links of one table: its trimmed tax id and its comparable name."""
    name = F.trim(F.col(name_col))
    tax = F.nullif(F.trim(F.col(tax_col)), F.lit(""))
    base = rows.select(name.alias("node"), tax.alias("tax")).where(F.col("node").isNotNull()).distinct()
    by_tax = base.select("node", F.concat(F.lit("cnpj:"), F.col("tax")).alias("key"))
    by_name = base.select("node", F.concat(F.lit("nome:"), comparable_name(F.col("node"))).alias("key"))
    return by_tax.unionByName(by_name)


def clusters_of(links: DataFrame, name_col: str = "instituicao_financeira") -> DataFrame:
    """One row per name with its cluster id (smallest name) and cluster size."""
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return comp.join(sizes, "component").select(
        F.col("node").alias(name_col), F.col("component").alias("cluster_id"), "tamanho")


def institution_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Name variants of complaint, ombudsman and irregularity data grouped into entities."""
    links = None
    for t in NAME_SOURCES:
        part = name_links(read_table(spark, root, t))
        links = part if links is None else links.unionByName(part)
    return clusters_of(links)


def yearly_totals(clusters: DataFrame, complaints: DataFrame, scores: DataFrame, irregularities: DataFrame) -> DataFrame:
    """Complaints, mean score and upheld irregularities per entity and year, over all its names.

    Each source is summed per name and year before names are joined to their
    entity, so a name with very many rows costs one row.
    """
    key = ["instituicao_financeira", "ano"]

    def measured(df: DataFrame, **columns: str) -> DataFrame:
        values = {"reclamacoes": F.lit(None).cast("bigint"), "nota": F.lit(None).cast("decimal(10,6)"),
                  "procedentes": F.lit(None).cast("bigint")} | {k: F.col(c) for k, c in columns.items()}
        return df.select(*key, *[v.alias(k) for k, v in values.items()])
    rows = (measured(complaints, reclamacoes="qtd_reclamacoes").unionByName(measured(scores, nota="nota_final"))
            .unionByName(measured(irregularities, procedentes="qtd_procedentes")).where("instituicao_financeira IS NOT NULL"))
    by_name = rows.groupBy(*key).agg(F.sum("reclamacoes").alias("reclamacoes"), F.sum("nota").alias("nota"),
                                     F.count("nota").alias("notas"), F.sum("procedentes").alias("procedentes"))
    return (by_name.join(clusters, "instituicao_financeira").groupBy("cluster_id", "ano")
            .agg(F.count(F.lit(1)).alias("nomes"), F.sum("reclamacoes").alias("total_reclamacoes"),
                 F.round(F.sum("nota") / F.nullif(F.sum("notas"), F.lit(0)), 2).cast("decimal(7,2)").alias("nota_final_media"),
                 F.sum("procedentes").alias("total_procedentes_irregularidades")))


def institution_entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Each institution over the years as one entity, whatever names the sources use for it."""
    return yearly_totals(institution_name_clusters(spark, root),
                         gold.complaint_measures(silver.silver_bank_complaints(spark, root)),
                         silver.silver_ombudsman(spark, root), silver.silver_bank_irregularities(spark, root))


# Consortium tables whose administrator names are grouped.
ADMINISTRATOR_SOURCES = ("consortium_complaint_extracts", "consortium_irregularity_rows")


def consortium_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Administrator name variants of consortium complaints and irregularities grouped into entities."""
    links = None
    for t in ADMINISTRATOR_SOURCES:
        part = name_links(read_table(spark, root, t), "administradora_de_consorcio", "cnpj_ac")
        links = part if links is None else links.unionByName(part)
    return clusters_of(links, "administradora")
