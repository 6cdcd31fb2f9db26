"""Analytic tables: rankings, annual summaries, risk tiers.

Each table has a DataFrame -> DataFrame builder and a function of
``(spark, root)``.  Ranks are 1..n positions, descending by the measure with
NULLs last and explicit tie-breakers, computed with
:func:`regrank.operators.ranking.number_rows` so that a dominant period or
institution does not end up in a single task.  Only irregularity rows, whose
groups stay small, are ranked by plain windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.functions import (
    BANK_TOP_PREFIXES,
    TOP_PREFIXES,
    bucket_category,
    exact_mean,
    rate_per_million,
    ratio_per_million_of_sums,
    risk_tier,
    strip_marker,
)
from regrank.functions.text import CONGLOMERATE_MARKER
from regrank.operators.ranking import number_rows, number_rows_multi, top_n_per_group
from regrank.plans import silver
from regrank.sources.tables import read_table


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


# --- bank complaints -----------------------------------------------------------

COMPLAINT_RANKING_COLUMNS = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "indice",
    "qtd_reclamacoes", "qtd_reclamacoes_reguladas_procedentes", "qtd_reclamacoes_reguladas_outras",
    "qtd_reclamacoes_nao_reguladas", "qtd_total_clientes_ccs_scr", "qtd_clientes_ccs", "qtd_clientes_scr",
    "qtd_clientes_fgc", "taxa_reclamacoes_por_milhao", "ranking_periodo", "tipo_instituicao", "data_carga",
)


def complaint_volume(df: DataFrame) -> Column:
    """Complaint volume across layouts: the old total, else the answered total."""
    return F.coalesce(F.col("qtd_total_reclamacoes"), F.col("qtd_total_reclamacoes_respondidas"))


def complaint_measures(typed: DataFrame) -> DataFrame:
    """Quarterly complaint volume and complaints per million customers, without ranks."""
    return typed.select(
        "ano", "trimestre",
        bucket_category("categoria", BANK_TOP_PREFIXES).alias("categoria"),
        "tipo", "cnpj_if", "instituicao_financeira", "indice",
        complaint_volume(typed).alias("qtd_reclamacoes"),
        "qtd_reclamacoes_reguladas_procedentes", "qtd_reclamacoes_reguladas_outras",
        "qtd_reclamacoes_nao_reguladas", "qtd_total_clientes_ccs_scr", "qtd_clientes_ccs",
        "qtd_clientes_scr", "qtd_clientes_fgc",
        "tipo_instituicao", "data_carga",
    ).withColumn("taxa_reclamacoes_por_milhao",
                 rate_per_million("qtd_reclamacoes", "qtd_total_clientes_ccs_scr"))


def rank_complaints(typed: DataFrame) -> DataFrame:
    """Quarterly complaint ranking with complaints per million customers."""
    ranked = number_rows(complaint_measures(typed), ["ano", "trimestre"],
                         [_desc("qtd_reclamacoes"), _asc("instituicao_financeira")], "ranking_periodo")
    return ranked.select(*COMPLAINT_RANKING_COLUMNS)


def complaint_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Institutions ranked within each quarter by complaint volume."""
    return rank_complaints(silver.silver_bank_complaints(spark, root))


def summarize_complaints_by_year(typed: DataFrame) -> DataFrame:
    """Per (ano, category bucket): institutions, complaints, mean index, customers."""
    return (typed
            .withColumn("categoria", bucket_category("categoria", BANK_TOP_PREFIXES))
            .groupBy("ano", "categoria")
            .agg(F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                 F.sum(complaint_volume(typed)).alias("total_reclamacoes"),
                 exact_mean("indice", 2, "decimal(11,2)").alias("indice_medio"),
                 F.sum("qtd_total_clientes_ccs_scr").alias("total_clientes")))


def annual_complaint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual bank complaint summary per category bucket."""
    return summarize_complaints_by_year(silver.silver_bank_complaints(spark, root))


# --- ombudsman -----------------------------------------------------------------

OMBUDSMAN_RANKING_COLUMNS = (
    "ano", "periodo", "tipo_periodo", "categoria", "tipo", "cnpj_if", "instituicao_financeira",
    "num_respostas_fornecidas", "num_respostas_atrasadas", "tempo_medio_respostas",
    "qtd_reclamacoes_proc_qualid", "qtd_reclamacoes_encerradas", "qtd_reclamacoes_proc_ouvidoria",
    "adesao_consumidor_gov", "nota_prazo", "nota_qualidade", "nota_final", "ranking_nota",
    "ranking_volume_reclamacoes", "data_carga",
)


def rank_ombudsman(typed: DataFrame) -> DataFrame:
    """Ranks by final score and by ombudsman complaint volume within each period."""
    base = typed.withColumn("categoria", bucket_category("categoria", TOP_PREFIXES))
    ranked = number_rows_multi(base, ["ano", "periodo", "tipo_periodo"], {
        "ranking_nota": [_desc("nota_final"), _asc("instituicao_financeira")],
        "ranking_volume_reclamacoes": [_desc("qtd_reclamacoes_proc_ouvidoria"), _asc("instituicao_financeira")],
    })
    return ranked.select(*OMBUDSMAN_RANKING_COLUMNS)


def ombudsman_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Ombudsman ranking per period."""
    return rank_ombudsman(silver.silver_ombudsman(spark, root))


def summarize_ombudsman_by_year(typed: DataFrame) -> DataFrame:
    """Per (ano, category bucket): institutions, mean scores, response totals."""
    return (typed
            .withColumn("categoria", bucket_category("categoria", TOP_PREFIXES))
            .groupBy("ano", "categoria")
            .agg(F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                 exact_mean("nota_final", 2, "decimal(7,2)").alias("nota_final_media"),
                 exact_mean("nota_prazo", 2, "decimal(7,2)").alias("nota_prazo_media"),
                 exact_mean("nota_qualidade", 2, "decimal(7,2)").alias("nota_qualidade_media"),
                 exact_mean("tempo_medio_respostas", 2, "decimal(7,2)").alias("tempo_medio_respostas"),
                 F.sum("num_respostas_fornecidas").cast("bigint").alias("total_respostas"),
                 F.sum("num_respostas_atrasadas").cast("bigint").alias("total_respostas_atrasadas"),
                 F.sum("qtd_reclamacoes_encerradas").cast("bigint").alias("total_reclamacoes_encerradas"),
                 F.count_if(F.col("adesao_consumidor_gov") == "SIM").alias("qtd_adesao_consumidor_gov")))


def ombudsman_annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual ombudsman summary per category bucket."""
    return summarize_ombudsman_by_year(silver.silver_ombudsman(spark, root))


# --- consortia -----------------------------------------------------------------

CONSORTIUM_RANKING_COLUMNS = (
    "ano", "semestre", "cnpj_ac", "administradora", "indice", "qtd_reclamacoes_procedentes",
    "qtd_reclamacoes_outras", "qtd_reclamacoes_nao_reguladas", "qtd_total_reclamacoes",
    "qtd_clientes_consorciados", "taxa_reclamacoes_por_milhao", "ranking_volume", "ranking_indice",
    "data_carga",
)


def consortium_measures(typed: DataFrame) -> DataFrame:
    """Half-yearly consortium complaints with their rate per million members, without ranks."""
    return typed.drop("ano_extracao", "periodo_extracao").withColumn(
        "taxa_reclamacoes_por_milhao", rate_per_million("qtd_total_reclamacoes", "qtd_clientes_consorciados"))


def rank_consortia(typed: DataFrame) -> DataFrame:
    """Ranks administrators per half-year by volume and by index."""
    ranked = number_rows_multi(consortium_measures(typed), ["ano", "semestre"], {
        "ranking_volume": [_desc("qtd_total_reclamacoes"), _asc("administradora")],
        "ranking_indice": [_desc("indice"), _asc("administradora")],
    })
    return ranked.select(*CONSORTIUM_RANKING_COLUMNS)


def consortium_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Consortium administrators ranked per half-year."""
    return rank_consortia(silver.silver_consortium_complaints(spark, root))


def summarize_consortia_by_year(typed: DataFrame) -> DataFrame:
    """Per ano: administrators, complaints, mean index, members, upheld, unregulated."""
    return (typed.groupBy("ano")
            .agg(F.count_distinct("administradora").alias("qtd_administradoras"),
                 F.sum("qtd_total_reclamacoes").alias("total_reclamacoes"),
                 exact_mean("indice", 2, "decimal(11,2)").alias("indice_medio"),
                 F.sum("qtd_clientes_consorciados").alias("total_clientes"),
                 F.sum("qtd_reclamacoes_procedentes").alias("total_procedentes"),
                 F.sum("qtd_reclamacoes_nao_reguladas").alias("total_nao_reguladas")))


def consortium_annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual consortium summary."""
    return summarize_consortia_by_year(silver.silver_consortium_complaints(spark, root))


# --- complaints joined with ombudsman scores -----------------------------------

RISK_COLUMNS = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "qtd_reclamacoes",
    "indice", "taxa_reclamacoes_por_milhao", "ranking_reclamacoes", "nota_ouvidoria",
    "nota_prazo_ouvidoria", "nota_qualidade_ouvidoria", "tempo_medio_respostas",
    "num_respostas_fornecidas", "num_respostas_atrasadas", "qtd_reclamacoes_encerradas_ouvidoria",
    "adesao_consumidor_gov", "tem_dado_ouvidoria", "classificacao_risco", "data_carga",
)


def enrich_with_ombudsman(ranking: DataFrame, ombudsman: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Left join of ranked complaints to the same quarter's ombudsman scores.

    The conglomerate marker is removed from the complaint name before
    matching.  Only quarterly scores join; unmatched rows keep NULL scores.
    No broadcast hint: both sides grow with the data, and adaptive execution
    switches to a broadcast join only when the measured side is small.
    ``carry`` names further complaint columns to keep.
    """
    left = ranking.alias("l").withColumn("__match_name", strip_marker("instituicao_financeira"))
    right = (ombudsman.where(F.col("tipo_periodo") == "T")
             .select(F.col("ano").alias("__r_ano"), F.col("periodo").alias("__r_periodo"),
                     F.col("instituicao_financeira").alias("__r_name"),
                     F.col("nota_final").alias("nota_ouvidoria"),
                     F.col("nota_prazo").alias("nota_prazo_ouvidoria"),
                     F.col("nota_qualidade").alias("nota_qualidade_ouvidoria"),
                     "tempo_medio_respostas", "num_respostas_fornecidas", "num_respostas_atrasadas",
                     F.col("qtd_reclamacoes_encerradas").alias("qtd_reclamacoes_encerradas_ouvidoria"),
                     "adesao_consumidor_gov"))
    cond = ((left["ano"] == right["__r_ano"]) & (left["trimestre"] == right["__r_periodo"])
            & (left["__match_name"] == right["__r_name"]))
    joined = left.join(right, cond, "left")
    return joined.select(
        "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "qtd_reclamacoes",
        "indice", "taxa_reclamacoes_por_milhao", F.col("ranking_periodo").alias("ranking_reclamacoes"),
        "nota_ouvidoria", "nota_prazo_ouvidoria", "nota_qualidade_ouvidoria", "tempo_medio_respostas",
        "num_respostas_fornecidas", "num_respostas_atrasadas", "qtd_reclamacoes_encerradas_ouvidoria",
        "adesao_consumidor_gov",
        F.when(F.col("nota_ouvidoria").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("tem_dado_ouvidoria"),
        risk_tier("qtd_reclamacoes", "nota_ouvidoria").alias("classificacao_risco"),
        "data_carga", *carry,
    )


def quarterly_ombudsman(spark: SparkSession, root: str) -> DataFrame:
    """Typed quarterly ombudsman scores.

    The period type is part of the deduplication key, so keeping only 'T'
    rows before deduplicating gives the same rows and shrinks the shuffle.
    """
    raw = read_table(spark, root, "ombudsman_records")
    return silver.ombudsman_typed(raw.where(F.trim(F.col("tipo_periodo")) == "T"))


def complaint_ombudsman_risk(spark: SparkSession, root: str) -> DataFrame:
    """Ranked complaints enriched with ombudsman scores and a combined risk tier."""
    return enrich_with_ombudsman(complaint_ranking(spark, root), quarterly_ombudsman(spark, root))


def complaints_with_risk(spark: SparkSession, root: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The same rows for reports that use no rank: ``ranking_reclamacoes`` is NULL and nothing is numbered."""
    measures = complaint_measures(silver.silver_bank_complaints(spark, root))
    return enrich_with_ombudsman(measures.withColumn("ranking_periodo", F.lit(None).cast("int")),
                                 quarterly_ombudsman(spark, root), carry)


def compare_sources_by_year(bank_ranking: DataFrame, consortium_rank: DataFrame) -> DataFrame:
    """Banks and consortia side by side per year, with complaints per million customer-periods."""
    def summary(df, fonte, periodicidade, entity, volume, customers):
        return (df.groupBy("ano")
                .agg(F.count_distinct(entity).alias("qtd_instituicoes"),
                     F.sum(volume).alias("total_reclamacoes"),
                     exact_mean("indice", 2, "decimal(11,2)").alias("indice_medio"),
                     F.sum(customers).alias("total_clientes"))
                .select(F.lit(fonte).alias("fonte"), "ano", F.lit(periodicidade).alias("periodicidade"),
                        "qtd_instituicoes", "total_reclamacoes", "indice_medio", "total_clientes"))
    both = summary(bank_ranking, "Bancos e Financeiras", "Trimestral", "instituicao_financeira",
                   "qtd_reclamacoes", "qtd_total_clientes_ccs_scr").unionByName(
        summary(consortium_rank, "Consórcios", "Semestral", "administradora",
                "qtd_total_reclamacoes", "qtd_clientes_consorciados"))
    return both.withColumn("taxa_por_milhao",
                           ratio_per_million_of_sums("total_reclamacoes", "total_clientes"))


def annual_source_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Banks versus consortia per year."""
    return compare_sources_by_year(complaint_measures(silver.silver_bank_complaints(spark, root)),
                                   consortium_measures(silver.silver_consortium_complaints(spark, root)))


# --- irregularities ------------------------------------------------------------

BANK_IRREGULARITY_RANKING_INPUT = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "irregularidade",
    "qtd_procedentes", "qtd_outras", "qtd_nao_reguladas", "qtd_total", "data_carga",
)


def _rank_rows_two_ways(df: DataFrame, period: list[str], entity: str, measure: str,
                        names: tuple[str, str]) -> DataFrame:
    """Ranks rows within (period, entity) and within (period, irregularity).

    Ties fall back to every other column ascending; rows equal in all of them
    take the second rank in the order of the first, so duplicates get
    matching rank pairs.  Plain windows do here, and move each row only once
    per rank: but for spaces around the names, deduplicated rows hold a pair
    of entity and irregularity once in a period, so no group is larger than
    the list of irregularities or of entities.
    """
    order = [_desc(measure)] + [_asc(c) for c in df.columns if c != measure]
    within_entity = Window.partitionBy(*period, entity).orderBy(*order)
    within_irregularity = Window.partitionBy(*period, "irregularidade").orderBy(*order, _asc(names[0]))
    return (df.withColumn(names[0], F.row_number().over(within_entity))
            .withColumn(names[1], F.row_number().over(within_irregularity)))


def rank_bank_irregularities(typed: DataFrame) -> DataFrame:
    """Ranks each row within its institution's quarter and within its irregularity's quarter."""
    base = typed.select(*BANK_IRREGULARITY_RANKING_INPUT)
    ranked = _rank_rows_two_ways(base, ["ano", "trimestre"], "instituicao_financeira", "qtd_procedentes",
                                 ("ranking_dentro_instituicao", "ranking_dentro_irregularidade"))
    return ranked.select(*BANK_IRREGULARITY_RANKING_INPUT[:-1], "ranking_dentro_instituicao",
                         "ranking_dentro_irregularidade", "data_carga")


def bank_irregularity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Bank irregularity rows ranked two ways by upheld complaints."""
    return rank_bank_irregularities(silver.silver_bank_irregularities(spark, root))


def summarize_irregularities_by_year(typed: DataFrame) -> DataFrame:
    """Per (ano, category): institutions, irregularity types, upheld and total complaints."""
    return (typed.groupBy("ano", "categoria")
            .agg(F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                 F.count_distinct("irregularidade").alias("qtd_tipos_irregularidade"),
                 F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_total").alias("total_reclamacoes")))


def irregularity_annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual bank irregularity summary per category bucket."""
    return summarize_irregularities_by_year(silver.silver_bank_irregularities(spark, root))


def irregularity_totals_by_quarter(typed: DataFrame) -> DataFrame:
    """Per (ano, trimestre, irregularidade): institutions, upheld and total complaints."""
    return (typed.groupBy("ano", "trimestre", "irregularidade")
            .agg(F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                 F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_total").alias("total_reclamacoes")))


def top_irregularities(typed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` irregularities with most upheld complaints in each quarter."""
    totals = irregularity_totals_by_quarter(typed)
    top = top_n_per_group(totals, ["ano", "trimestre"],
                          [_desc("total_procedentes"), _asc("irregularidade")], n, "rank_periodo")
    return top.select("ano", "trimestre", "irregularidade", "qtd_instituicoes", "total_procedentes",
                      "total_reclamacoes", "rank_periodo")


def top_irregularities_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Top ten irregularities per quarter."""
    return top_irregularities(silver.silver_bank_irregularities(spark, root))


def rank_consortium_irregularities(typed: DataFrame) -> DataFrame:
    """Ranks each row within its administrator's and its irregularity's half-year."""
    base = typed.drop("arquivo_origem")
    ranked = _rank_rows_two_ways(base, ["ano", "semestre"], "administradora", "qtd_procedentes",
                                 ("ranking_dentro_administradora", "ranking_dentro_irregularidade"))
    return ranked.select("ano", "semestre", "cnpj_ac", "administradora", "irregularidade", "qtd_procedentes",
                         "qtd_outras", "qtd_nao_reguladas", "qtd_total", "ranking_dentro_administradora",
                         "ranking_dentro_irregularidade", "data_carga")


def consortium_irregularity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Consortium irregularity rows ranked two ways by upheld complaints."""
    return rank_consortium_irregularities(silver.silver_consortium_irregularities(spark, root))


def irregularity_evolution(typed: DataFrame) -> DataFrame:
    """Per (institution, ano, trimestre): upheld and total complaints, irregularity types."""
    return (typed.groupBy("instituicao_financeira", "ano", "trimestre")
            .agg(F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_total").alias("total_reclamacoes"),
                 F.count_distinct("irregularidade").alias("qtd_tipos_irregularidade")))


def institution_irregularity_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly irregularity evolution per institution."""
    return irregularity_evolution(silver.silver_bank_irregularities(spark, root))


def summarize_consortium_irregularities_by_year(typed: DataFrame) -> DataFrame:
    """Per ano: administrators, irregularity types, upheld and total complaints."""
    return (typed.groupBy("ano")
            .agg(F.count_distinct("administradora").alias("qtd_administradoras"),
                 F.count_distinct("irregularidade").alias("qtd_tipos_irregularidade"),
                 F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_total").alias("total_reclamacoes")))


def consortium_irregularity_annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual consortium irregularity summary."""
    return summarize_consortium_irregularities_by_year(silver.silver_consortium_irregularities(spark, root))


def summarize_conglomerates(typed: DataFrame) -> DataFrame:
    """Per (conglomerado, ano, trimestre): members, answered, upheld, analysed, mean index."""
    return (typed.groupBy("conglomerado", "ano", "trimestre")
            .agg(F.count_distinct("instituicao_financeira").alias("membros"),
                 F.sum("qtd_total_respondidas").alias("total_respondidas"),
                 F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_analisadas").alias("total_analisadas"),
                 exact_mean("indice", 2, "decimal(11,2)").alias("indice_medio")))


def conglomerate_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Complaint totals per conglomerate and quarter."""
    return summarize_conglomerates(silver.silver_conglomerate_complaints(spark, root))


def member_shares(typed: DataFrame) -> DataFrame:
    """Each conglomerate member's upheld complaints, share of its conglomerate's
    quarter total (percent, 2 places) and rank within the conglomerate.

    Totals come from an aggregate joined back on the group key rather than a
    window sum, so a very large conglomerate is summed map-side.
    """
    keys = ["conglomerado", "ano", "trimestre"]
    members = typed.select(*keys, "instituicao_financeira", "cnpj_if", "qtd_procedentes")
    totals = members.groupBy(*[F.col(k).alias(f"__t_{k}") for k in keys]) \
        .agg(F.sum("qtd_procedentes").alias("total_conglomerado"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__t_{k}"))
        cond = c if cond is None else cond & c
    joined = members.join(totals, cond, "left") \
        .select(*keys, "instituicao_financeira", "cnpj_if", "qtd_procedentes", "total_conglomerado")
    share = F.when(F.col("total_conglomerado") > 0, F.expr(
        "(2 * CAST(qtd_procedentes AS DECIMAL(38,0)) * 10000 + total_conglomerado) div (2 * total_conglomerado)"))
    with_share = joined.withColumn("participacao", (share.cast("decimal(38,0)") / F.lit(100)).cast("decimal(7,2)"))
    ranked = number_rows(with_share, keys, [_desc("qtd_procedentes"), _asc("instituicao_financeira"),
                                            _asc("cnpj_if")], "ranking_membro")
    return ranked.select(*keys, "instituicao_financeira", "cnpj_if", "qtd_procedentes", "total_conglomerado",
                         "participacao", "ranking_membro")


def conglomerate_member_share(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked within their conglomerate's quarter by upheld complaints, with their share."""
    return member_shares(silver.silver_conglomerate_complaints(spark, root))


def reconcile_conglomerates(members: DataFrame, complaints: DataFrame) -> DataFrame:
    """Member sums of each conglomerate's quarter against the conglomerate's own complaint row.

    Members are aggregated per (conglomerado, ano, trimestre) first and the
    typed complaints are unique per (ano, trimestre, name), so the left join
    pairs one row with at most one row.  ``encontrado`` tells whether the
    complaint table has the conglomerate's row; the differences are member
    sum minus published figure.
    """
    keys = ["conglomerado", "ano", "trimestre"]
    per = members.groupBy(*keys).agg(
        F.count_distinct("instituicao_financeira").alias("membros"),
        F.sum("qtd_procedentes").alias("soma_membros_procedentes"),
        F.sum("qtd_total_respondidas").alias("soma_membros_respondidas"))
    own = complaints.select(F.col("ano").alias("__ano"), F.col("trimestre").alias("__tri"),
                            F.col("instituicao_financeira").alias("__nome"),
                            F.col("qtd_reclamacoes_procedentes").alias("procedentes_ranking"),
                            F.col("qtd_total_reclamacoes_respondidas").alias("respondidas_ranking"),
                            F.lit(True).alias("__hit"))
    joined = per.join(own, (per["ano"] == own["__ano"]) & (per["trimestre"] == own["__tri"])
                      & (per["conglomerado"] == own["__nome"]), "left")
    return joined.select(
        *keys, "membros", "soma_membros_procedentes", "procedentes_ranking",
        (F.col("soma_membros_procedentes") - F.col("procedentes_ranking")).alias("diferenca_procedentes"),
        "soma_membros_respondidas", "respondidas_ranking",
        (F.col("soma_membros_respondidas") - F.col("respondidas_ranking")).alias("diferenca_respondidas"),
        F.coalesce(F.col("__hit"), F.lit(False)).alias("encontrado"))


def conglomerate_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Conglomerate member totals against the conglomerate's published complaint figures."""
    return reconcile_conglomerates(silver.silver_conglomerate_complaints(spark, root),
                                   silver.silver_bank_complaints(spark, root))


def member_coverage(members: DataFrame, complaints: DataFrame) -> DataFrame:
    """Gaps between the conglomerate member files and the bank complaint table, per quarter.

    'membro_sem_ranking': a member institution with no complaint row of its
    own in that quarter.  'conglomerado_sem_membros': a conglomerate row of
    the complaint table (name with the conglomerate marker) in a quarter the
    member files cover, with no member rows.  Both sides are reduced to
    distinct keys before the anti-joins.
    """
    ranked = complaints.select("ano", "trimestre", "instituicao_financeira").distinct()
    member_keys = members.select("conglomerado", "ano", "trimestre", "instituicao_financeira").distinct()
    missing_members = member_keys.join(ranked, ["ano", "trimestre", "instituicao_financeira"], "left_anti") \
        .select(F.lit("membro_sem_ranking").alias("situacao"), "conglomerado", "ano", "trimestre",
                "instituicao_financeira")
    covered = members.select("ano", "trimestre").distinct()
    groups = members.select(F.col("conglomerado").alias("instituicao_financeira"), "ano", "trimestre").distinct()
    conglomerates = ranked.where(F.col("instituicao_financeira").contains(CONGLOMERATE_MARKER)) \
        .join(covered, ["ano", "trimestre"], "left_semi")
    lonely = conglomerates.join(groups, ["ano", "trimestre", "instituicao_financeira"], "left_anti") \
        .select(F.lit("conglomerado_sem_membros").alias("situacao"),
                F.col("instituicao_financeira").alias("conglomerado"), "ano", "trimestre",
                F.lit(None).cast("string").alias("instituicao_financeira"))
    return missing_members.unionByName(lonely)


def conglomerate_member_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Member institutions without complaint rows, and conglomerates without member rows, per quarter."""
    return member_coverage(silver.silver_conglomerate_complaints(spark, root), silver.silver_bank_complaints(spark, root))


def uncatalogued_irregularities(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reported irregularities whose year's catalogue lacks them, with their weight.

    The report groups by the same (ano, irregularidade) the anti-join
    matches on, so rows are aggregated first and the join sees one row per
    key, however many rows a common irregularity has.
    """
    known = (catalog.where(F.col("tipo_periodo") == "T")
             .select("ano", "irregularidade").distinct())
    per_key = (typed.groupBy("ano", "irregularidade")
               .agg(F.count(F.lit(1)).alias("linhas"),
                    F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                    F.sum("qtd_procedentes").alias("total_procedentes")))
    return per_key.join(known, ["ano", "irregularidade"], "left_anti")


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Irregularity types reported but absent from that year's catalogue."""
    return uncatalogued_irregularities(silver.silver_bank_irregularities(spark, root),
                                       silver.silver_irregularity_catalog(spark, root))
