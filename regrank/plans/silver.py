"""Typed tables: raw text cleaned, cast and deduplicated.

Each dataset has a DataFrame -> DataFrame function (``type_*``) and a
``silver_*`` function of ``(spark, root)`` that reads the raw table from a
folder of Parquet tables.

Two deduplication styles exist because the sources differ:

* API extracts are typed keys first: (year, period, trimmed name), latest
  load time wins, remaining raw columns break ties.
* Downloaded files are deduplicated on their raw, untrimmed key before
  typing, so names that differ only in trailing spaces stay separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions import (
    TOP_PREFIXES,
    blank_to_null,
    bucket_category,
    first_char_int,
    first_digit_run,
    parse_comma_decimal,
    parse_count,
    parse_grouped_decimal,
    parse_integral,
    trimmed,
)
from regrank.operators.dedup import latest_packed, latest_per_key, raw_tiebreak
from regrank.sources.tables import col_or_null, read_table

# Raw count columns of the bank complaint feed and their typed names.  The
# first eight are the original layout, the last five appeared in 2024.
BANK_COMPLAINT_COUNTS = {
    "quantidade_de_reclamacoes_reguladas_procedentes": "qtd_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras": "qtd_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas": "qtd_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes": "qtd_total_reclamacoes",
    "quantidade_total_de_clientes_ccs_e_scr": "qtd_total_clientes_ccs_scr",
    "quantidade_de_clientes_ccs": "qtd_clientes_ccs",
    "quantidade_de_clientes_scr": "qtd_clientes_scr",
    "quantidade_de_clientes_fgc": "qtd_clientes_fgc",
    "quantidade_total_de_reclamacoes_respondidas": "qtd_total_reclamacoes_respondidas",
    "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas":
        "qtd_reclamacoes_reguladas_proc_extrapoladas",
    "quantidade_de_reclamacoes_procedentes": "qtd_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_procedentes_extrapoladas": "qtd_reclamacoes_procedentes_extrapoladas",
    "quantidade_total_de_reclamacoes_analisadas": "qtd_total_reclamacoes_analisadas",
}

# Raw count columns of the consortium feed and their typed names.
CONSORTIUM_COMPLAINT_COUNTS = {
    "quantidade_de_reclamacoes_reguladas_procedentes": "qtd_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras": "qtd_reclamacoes_outras",
    "quantidade_de_reclamacoes_nao_reguladas": "qtd_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes": "qtd_total_reclamacoes",
    "quantidade_de_clientes_consorciados": "qtd_clientes_consorciados",
}

def _ts(col: str) -> Column:
    return F.col(col).cast("timestamp")


# --- bank complaints (API) -----------------------------------------------------


def dedup_bank_complaints(raw: DataFrame) -> DataFrame:
    """Latest load per (year, quarter, trimmed institution) on raw rows."""
    keys = [trimmed("ano").cast("int"), first_char_int("trimestre"), trimmed("instituicao_financeira")]
    order = [_ts("data_carga")] + raw_tiebreak(raw, exclude=("data_carga",))
    return latest_per_key(raw, keys, order)


def type_bank_complaints(raw: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Typed columns of bank complaint rows (no deduplication), plus ``extra``."""
    counts = [parse_count(col_or_null(raw, src)).alias(dst) for src, dst in BANK_COMPLAINT_COUNTS.items()]
    return raw.select(
        trimmed("ano").cast("int").alias("ano"),
        first_char_int("trimestre").alias("trimestre"),
        trimmed("categoria").alias("categoria"),
        trimmed("tipo").alias("tipo"),
        blank_to_null("cnpj_if").alias("cnpj_if"),
        trimmed("instituicao_financeira").alias("instituicao_financeira"),
        parse_grouped_decimal("indice").alias("indice"),
        *counts,
        F.col("ano_extracao").cast("int").alias("ano_extracao"),
        F.col("periodo_extracao").cast("int").alias("periodo_extracao"),
        trimmed("tipo_instituicao").alias("tipo_instituicao"),
        _ts("data_carga").alias("data_carga"),
        *extra,
    )


def bank_complaints_typed(raw: DataFrame) -> DataFrame:
    """One typed row per (ano, trimestre, instituicao_financeira), latest load."""
    return type_bank_complaints(dedup_bank_complaints(raw))


def silver_bank_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated bank complaints."""
    return bank_complaints_typed(read_table(spark, root, "bank_complaint_extracts"))


# --- ombudsman scores (API) ----------------------------------------------------


def dedup_ombudsman(raw: DataFrame) -> DataFrame:
    """Latest load per (year, period, period type, trimmed institution) on raw rows."""
    keys = [F.col("ano").cast("int"), F.col("periodo").cast("int"), trimmed("tipo_periodo"),
            trimmed("instituicao_financeira")]
    order = [_ts("data_carga")] + raw_tiebreak(raw, exclude=("data_carga",))
    return latest_per_key(raw, keys, order)


def ombudsman_typed(raw: DataFrame) -> DataFrame:
    """One typed row per (ano, periodo, tipo_periodo, instituicao_financeira)."""
    return dedup_ombudsman(raw).select(
        F.col("ano").cast("int").alias("ano"),
        F.col("periodo").cast("int").alias("periodo"),
        trimmed("tipo_periodo").alias("tipo_periodo"),
        trimmed("categoria").alias("categoria"),
        trimmed("tipo").alias("tipo"),
        blank_to_null("cnpj_if").alias("cnpj_if"),
        trimmed("instituicao_financeira").alias("instituicao_financeira"),
        parse_integral("num_respostas_fornecidas").alias("num_respostas_fornecidas"),
        parse_integral("num_respostas_atrasadas").alias("num_respostas_atrasadas"),
        parse_comma_decimal("tempo_medio_respostas").alias("tempo_medio_respostas"),
        parse_integral("qtd_reclamacoes_proc_qualid").alias("qtd_reclamacoes_proc_qualid"),
        parse_integral("qtd_reclamacoes_encerradas").alias("qtd_reclamacoes_encerradas"),
        parse_integral("qtd_reclamacoes_proc_ouvidoria").alias("qtd_reclamacoes_proc_ouvidoria"),
        trimmed("adesao_consumidor_gov").alias("adesao_consumidor_gov"),
        parse_comma_decimal("nota_prazo").alias("nota_prazo"),
        parse_comma_decimal("nota_qualidade").alias("nota_qualidade"),
        parse_comma_decimal("nota_final").alias("nota_final"),
        _ts("data_carga").alias("data_carga"),
    )


def silver_ombudsman(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated ombudsman scores."""
    return ombudsman_typed(read_table(spark, root, "ombudsman_records"))


# --- consortium complaints (API) -----------------------------------------------


def dedup_consortium_complaints(raw: DataFrame) -> DataFrame:
    """Latest load per (year, half-year, trimmed administrator) on raw rows."""
    keys = [trimmed("ano").cast("int"), first_char_int("semestre"), trimmed("administradora_de_consorcio")]
    order = [_ts("_data_carga")] + raw_tiebreak(raw, exclude=("_data_carga",))
    return latest_per_key(raw, keys, order)


def consortium_complaints_typed(raw: DataFrame) -> DataFrame:
    """One typed row per (ano, semestre, administradora), latest load."""
    d = dedup_consortium_complaints(raw)
    counts = [parse_count(col_or_null(d, src)).alias(dst) for src, dst in CONSORTIUM_COMPLAINT_COUNTS.items()]
    return d.select(
        trimmed("ano").cast("int").alias("ano"),
        first_char_int("semestre").alias("semestre"),
        blank_to_null("cnpj_ac").alias("cnpj_ac"),
        trimmed("administradora_de_consorcio").alias("administradora"),
        parse_grouped_decimal("indice").alias("indice"),
        *counts,
        F.col("_ano_extracao").cast("int").alias("ano_extracao"),
        F.col("_periodo_extracao").cast("int").alias("periodo_extracao"),
        _ts("_data_carga").alias("data_carga"),
    )


def silver_consortium_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated consortium complaints."""
    return consortium_complaints_typed(read_table(spark, root, "consortium_complaint_extracts"))


# --- downloaded files ------------------------------------------------------------


def dedup_file_rows(raw: DataFrame, table: str) -> DataFrame:
    """One row per raw key of ``table``: latest _data_carga, then greatest _arquivo_origem,
    then greatest remaining columns as text (NULL lowest)."""
    period, *names = FILE_KEYS[table]
    key = ["ano", first_digit_run(col_or_null(raw, period)), *names]
    return latest_packed(raw.withColumn("_data_carga", _ts("_data_carga")), key, "_data_carga", ["_arquivo_origem"])


# What identifies a row in each table of downloaded files, beside ``ano``: the
# column whose first number is the period, then columns compared as written.
FILE_KEYS = {
    "bank_irregularity_rows": ("trimestre", "instituicao_financeira", "irregularidade"),
    "consortium_irregularity_rows": ("semestre", "administradora_de_consorcio", "irregularidade"),
    "conglomerate_complaint_rows": ("trimestre", "cnpj_if", "instituicao_financeira"),
    "irregularity_catalog_rows": ("trimestre", "tipo", "irregularidade"),
}


def file_key(raw: DataFrame, table: str) -> list[Column]:
    """Raw key of the rows of ``table``."""
    period, *rest = FILE_KEYS[table]
    return [F.col("ano"), first_digit_run(col_or_null(raw, period)), *map(F.col, rest)]


def bank_irregularities_typed(raw: DataFrame) -> DataFrame:
    """Bank irregularity rows deduplicated on the raw key, then typed.

    ``qtd_procedentes`` merges the two published layouts (new name first);
    the other counts stay NULL where a layout lacks them.
    """
    d = dedup_file_rows(raw, "bank_irregularity_rows")
    return d.select(
        trimmed("ano").cast("int").alias("ano"),
        first_digit_run("trimestre", "int").alias("trimestre"),
        bucket_category("categoria", TOP_PREFIXES).alias("categoria"),
        trimmed("tipo").alias("tipo"),
        blank_to_null("cnpj_if").alias("cnpj_if"),
        trimmed("instituicao_financeira").alias("instituicao_financeira"),
        trimmed("irregularidade").alias("irregularidade"),
        F.coalesce(parse_count(col_or_null(d, "quantidade_de_reclamacoes_procedentes")),
                   parse_count(col_or_null(d, "quantidade_de_reclamacoes_reguladas_procedentes"))
                   ).alias("qtd_procedentes"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_reguladas_outras")).alias("qtd_outras"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_nao_reguladas")).alias("qtd_nao_reguladas"),
        parse_count(col_or_null(d, "quantidade_total_de_reclamacoes")).alias("qtd_total"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas")
                    ).alias("qtd_procedentes_extrapoladas"),
        trimmed("_arquivo_origem").alias("arquivo_origem"),
        _ts("_data_carga").alias("data_carga"),
    )


def silver_bank_irregularities(spark: SparkSession, root: str) -> DataFrame:
    """Typed bank irregularities, one row per raw key."""
    return bank_irregularities_typed(read_table(spark, root, "bank_irregularity_rows"))


def consortium_irregularities_typed(raw: DataFrame) -> DataFrame:
    """Consortium irregularity rows deduplicated on the raw key, then typed."""
    d = dedup_file_rows(raw, "consortium_irregularity_rows")
    return d.select(
        trimmed("ano").cast("int").alias("ano"),
        first_digit_run("semestre", "int").alias("semestre"),
        blank_to_null("cnpj_ac").alias("cnpj_ac"),
        trimmed("administradora_de_consorcio").alias("administradora"),
        trimmed("irregularidade").alias("irregularidade"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_reguladas_procedentes")).alias("qtd_procedentes"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_reguladas_outras")).alias("qtd_outras"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_nao_reguladas")).alias("qtd_nao_reguladas"),
        parse_count(col_or_null(d, "quantidade_total_de_reclamacoes")).alias("qtd_total"),
        trimmed("_arquivo_origem").alias("arquivo_origem"),
        _ts("_data_carga").alias("data_carga"),
    )


def silver_consortium_irregularities(spark: SparkSession, root: str) -> DataFrame:
    """Typed consortium irregularities, one row per raw key."""
    return consortium_irregularities_typed(read_table(spark, root, "consortium_irregularity_rows"))


def conglomerate_complaints_typed(raw: DataFrame) -> DataFrame:
    """Complaints by conglomerate member, deduplicated on the raw key, then typed."""
    d = dedup_file_rows(raw, "conglomerate_complaint_rows")
    return d.select(
        trimmed("ano").cast("int").alias("ano"),
        first_digit_run("trimestre", "int").alias("trimestre"),
        bucket_category("categoria", TOP_PREFIXES).alias("categoria"),
        trimmed("tipo").alias("tipo"),
        blank_to_null("cnpj_if").alias("cnpj_if"),
        trimmed("conglomerado").alias("conglomerado"),
        trimmed("instituicao_financeira").alias("instituicao_financeira"),
        parse_grouped_decimal("indice").alias("indice"),
        parse_count(col_or_null(d, "quantidade_total_de_reclamacoes_respondidas")).alias("qtd_total_respondidas"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_procedentes")).alias("qtd_procedentes"),
        parse_count(col_or_null(d, "quantidade_de_reclamacoes_procedentes_extrapoladas")
                    ).alias("qtd_procedentes_extrapoladas"),
        parse_count(col_or_null(d, "quantidade_total_de_reclamacoes_analisadas")).alias("qtd_analisadas"),
        trimmed("_arquivo_origem").alias("arquivo_origem"),
        _ts("_data_carga").alias("data_carga"),
    )


def silver_conglomerate_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Typed complaints by conglomerate member."""
    return conglomerate_complaints_typed(read_table(spark, root, "conglomerate_complaint_rows"))


def irregularity_catalog_typed(raw: DataFrame) -> DataFrame:
    """Irregularity catalogue: unified period, trimmed text, no blank irregularity.

    The deduplication key is (ano, quarter number, tipo, irregularidade), as
    published: the half-year is not part of it.
    """
    d = dedup_file_rows(raw, "irregularity_catalog_rows")
    q = first_digit_run(col_or_null(d, "trimestre"), "int")
    h = first_digit_run(col_or_null(d, "semestre"), "int")
    out = d.select(
        trimmed("ano").cast("int").alias("ano"),
        F.coalesce(q, h).alias("periodo"),
        F.when(q.isNotNull(), F.lit("T")).otherwise(F.lit("S")).alias("tipo_periodo"),
        trimmed("tipo").alias("tipo"),
        trimmed("irregularidade").alias("irregularidade"),
        trimmed(col_or_null(d, "aplicacao")).alias("aplicacao"),
    )
    return out.where(F.col("irregularidade").isNotNull() & (F.col("irregularidade") != ""))


def silver_irregularity_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned irregularity catalogue."""
    return irregularity_catalog_typed(read_table(spark, root, "irregularity_catalog_rows"))


__all__ = [
    "BANK_COMPLAINT_COUNTS", "CONSORTIUM_COMPLAINT_COUNTS", "bank_complaints_typed",
    "bank_irregularities_typed", "conglomerate_complaints_typed", "consortium_complaints_typed",
    "consortium_irregularities_typed", "dedup_bank_complaints", "dedup_consortium_complaints",
    "dedup_file_rows", "dedup_ombudsman",
    "irregularity_catalog_typed", "ombudsman_typed", "silver_bank_complaints",
    "silver_bank_irregularities", "silver_conglomerate_complaints", "silver_consortium_complaints",
    "silver_consortium_irregularities", "silver_irregularity_catalog", "silver_ombudsman",
    "type_bank_complaints",
]
