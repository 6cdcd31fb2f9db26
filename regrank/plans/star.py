"""Star schema for dashboards: four dimensions and two fact tables.

Every dimension holds each member once, a missing value included, under an id.
Facts are joined to the written dimensions and keep ids and measures only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.operators.ranking import global_positions
from regrank.plans import gold, silver
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources.tables import read_table

# Dimension tables: their id and the columns that make a member.
DIMENSIONS = {
    "Dim_Tempo": ("id_tempo", ("ano", "periodo", "tipo_periodo")),
    "Dim_Instituicao": ("id_instituicao", ("nome_instituicao", "tipo_instituicao")),
    "Dim_Risco": ("id_risco", ("classificacao_risco",)),
    "Dim_Irregularidade": ("id_irregularidade", ("descricao_irregularidade",)),
}
SERVICE, IRREGULARITIES = "Fato_Atendimento", "Fato_Irregularidades"
FACTS = {
    SERVICE: ("atendimento", ("Dim_Tempo", "Dim_Instituicao", "Dim_Risco")),
    IRREGULARITIES: ("irregularidades", ("Dim_Tempo", "Dim_Instituicao", "Dim_Irregularidade")),
}
MEASURES = {"qtd_total_reclamacoes": "bigint", "qtd_clientes": "bigint", "indice_reclamacoes": "decimal(10,2)",
            "nota_ouvidoria": "decimal(10,6)", "qtd_ocorrencias": "bigint"}


class MissingMemberError(RuntimeError):
    """A fact refers to a member that its dimension lacks."""


def service_facts(risk: DataFrame, consortia: DataFrame) -> DataFrame:
    """Quarterly complaints of banks and half-yearly ones of consortia, as one set of facts."""
    banks = risk.select("ano", F.col("trimestre").alias("periodo"), F.lit("T").alias("tipo_periodo"),
                        F.col("instituicao_financeira").alias("nome_instituicao"), F.lit("Banco").alias("tipo_instituicao"),
                        "classificacao_risco", F.col("qtd_reclamacoes").alias("qtd_total_reclamacoes"),
                        F.col("qtd_total_clientes_ccs_scr").alias("qtd_clientes"),
                        F.col("indice").alias("indice_reclamacoes"), "nota_ouvidoria")
    return banks.unionByName(consortia.select(
        "ano", F.col("semestre").alias("periodo"), F.lit("S").alias("tipo_periodo"),
        F.col("administradora").alias("nome_instituicao"), F.lit("Consórcio").alias("tipo_instituicao"),
        F.lit(None).cast("string").alias("classificacao_risco"), "qtd_total_reclamacoes",
        F.col("qtd_clientes_consorciados").alias("qtd_clientes"), F.col("indice").alias("indice_reclamacoes"),
        F.lit(None).cast("decimal(10,6)").alias("nota_ouvidoria")))


def irregularity_facts(typed: DataFrame) -> DataFrame:
    """Upheld complaints per quarter, institution and irregularity."""
    return typed.groupBy("ano", F.col("trimestre").alias("periodo"), F.lit("T").alias("tipo_periodo"),
                         F.col("instituicao_financeira").alias("nome_instituicao"),
                         F.lit("Banco").alias("tipo_instituicao"),
                         F.col("irregularidade").alias("descricao_irregularidade")
                         ).agg(F.sum("qtd_procedentes").alias("qtd_ocorrencias"))


def _join_members(facts: DataFrame, dimension: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``facts`` with the dimension's id instead of its columns; a missing value finds its own member."""
    named = dimension.withColumnsRenamed({c: f"__{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return facts.join(named, same, "left").drop(*columns, *named.columns[1:])


def write_star(spark: SparkSession, facts: dict[str, DataFrame], out_root: str) -> None:
    """Writes the dimensions and then the facts (by table name) under ``out_root``."""
    for name, (id_column, columns) in DIMENSIONS.items():
        members = None
        for fact, df in facts.items():
            if name in FACTS[fact][1]:
                members = df.select(*columns) if members is None else members.unionByName(df.select(*columns))
        placed = global_positions(members.distinct(), [F.col(c).asc_nulls_first() for c in columns], id_column)
        write_table(placed.select(id_column, *columns), out_root, name)
    for fact, df in facts.items():
        for name in FACTS[fact][1]:
            df = _join_members(df, read_table(spark, out_root, name), DIMENSIONS[name][1])
        write_table(df, out_root, fact)
        check_members(spark, out_root, fact)


def check_members(spark: SparkSession, root: str, fact: str) -> None:
    """Raises if some id of a written fact table is not in its dimension."""
    facts = read_table(spark, root, fact)
    for name in FACTS[fact][1]:
        id_column = DIMENSIONS[name][0]
        lost = facts.select(id_column).distinct().join(read_table(spark, root, name), id_column, "left_anti").count()
        if lost:
            raise MissingMemberError(f"{fact} has {lost} values of {id_column} that {name} lacks")


def star_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both fact tables joined to their dimensions through the ids."""
    kinds = {f.name: f.dataType for name in DIMENSIONS for f in read_table(spark, root, name).schema} | MEASURES
    order = ["ano", "periodo", "tipo_periodo", "nome_instituicao", "tipo_instituicao", "descricao_irregularidade",
             "classificacao_risco", *[i for i, _ in DIMENSIONS.values()], *MEASURES]
    parts = []
    for fact, (label, dimensions) in FACTS.items():
        df = read_table(spark, root, fact)
        for name in dimensions:
            df = df.join(read_table(spark, root, name), DIMENSIONS[name][0])
        parts.append(df.select(F.lit(label).alias("fato"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in order]))
    return parts[0].unionByName(parts[1])


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Builds the star schema in a fresh folder and returns its facts with their members."""
    # several passes read the facts, so they are written once first
    folder, out = work_folder(spark, "facts"), work_folder(spark, "star")
    write_table(service_facts(gold.complaints_with_risk(spark, root, carry=("qtd_total_clientes_ccs_scr",)),
                              silver.silver_consortium_complaints(spark, root)), folder, SERVICE)
    write_table(irregularity_facts(silver.silver_bank_irregularities(spark, root)), folder, IRREGULARITIES)
    write_star(spark, {name: read_table(spark, folder, name) for name in FACTS}, out)
    return star_rows(spark, out)
