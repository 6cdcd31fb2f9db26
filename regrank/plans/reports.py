"""Reports over the typed and analytic tables: coverage, tiers, top lists,
profiles and data-quality checks.

Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition; the position
column is numbered after the limit, on k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.functions import exact_mean, first_char_int, first_digit_run, severity_position, strip_marker, trimmed
from regrank.functions.text import fold_to_ascii
from regrank.plans import gold, silver
from regrank.sources.tables import read_table


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def sorted_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows ordered by ``columns`` ascending (for display; stored tables are not ordered)."""
    return df.orderBy(*[_asc(c) for c in columns])


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, position: str = "posicao") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def latest_period(df: DataFrame, year: str, period: str) -> DataFrame:
    """Rows of the greatest (year, period) with both parts present (a one-row semi-join)."""
    present = df.where(F.col(year).isNotNull() & F.col(period).isNotNull())
    last = present.agg(F.max(F.struct(F.col(year).alias("y"), F.col(period).alias("p"))).alias("m")) \
        .select(F.col("m.y").alias("__y"), F.col("m.p").alias("__p"))
    return present.join(F.broadcast(last), (present[year] == last["__y"]) & (present[period] == last["__p"]),
                        "left_semi")


def rows_of_latest_period(raw: DataFrame, year: Column, period: Column) -> DataFrame:
    """Raw rows whose (year, period) key values are the greatest present.

    ``year`` and ``period`` are the typed key expressions over raw columns.
    Because deduplication keys include them, keeping only these raw rows
    before typing gives exactly the typed rows of the latest period, and the
    expensive deduplication runs on one period instead of all of them.
    """
    keyed = raw.select("*", year.alias("__y"), period.alias("__p"))
    last = (keyed.select("__y", "__p").where(F.col("__y").isNotNull() & F.col("__p").isNotNull())
            .agg(F.max(F.struct("__y", "__p")).alias("m"))
            .select(F.col("m.__y").alias("__ly"), F.col("m.__p").alias("__lp")))
    picked = keyed.join(F.broadcast(last), (F.col("__y") == F.col("__ly")) & (F.col("__p") == F.col("__lp")),
                        "left_semi")
    return picked.drop("__y", "__p")


# --- complaints and risk -------------------------------------------------------


def match_coverage(risk: DataFrame) -> DataFrame:
    """Rows, rows with an ombudsman score and the percentage (1 place)."""
    agg = risk.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("tem_dado_ouvidoria") == 1).alias("com_ouvidoria"))
    tenths = F.when(F.col("total") > 0, F.expr(
        "(2 * CAST(com_ouvidoria AS DECIMAL(38,0)) * 1000 + total) div (2 * total)"))
    return agg.select("total", "com_ouvidoria",
                      (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(26,1)").alias("pct_cobertura"))


def ombudsman_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many complaint rows found an ombudsman score."""
    return match_coverage(gold.complaints_with_risk(spark, root))


def tier_distribution(risk: DataFrame) -> DataFrame:
    """Rows, mean volume (0 places) and mean score (2 places) per tier, most severe first."""
    classified = risk.where(F.col("classificacao_risco").isNotNull())
    agg = classified.groupBy("classificacao_risco").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.sum("qtd_reclamacoes").alias("__s"), F.count("qtd_reclamacoes").alias("__n"),
        exact_mean("nota_ouvidoria", 2, "decimal(7,2)").alias("media_nota_ouvidoria"))
    mean0 = F.when(F.col("__n") > 0, F.expr("(2 * CAST(__s AS DECIMAL(38,0)) + __n) div (2 * __n)"))
    return (agg.select("classificacao_risco", "qtd", mean0.cast("double").alias("media_reclamacoes"),
                       "media_nota_ouvidoria")
            .orderBy(severity_position("classificacao_risco")))


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of combined risk tiers, in severity order."""
    return tier_distribution(gold.complaints_with_risk(spark, root))


def critical_top(risk: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` CRÍTICO rows with the largest complaint volume."""
    crit = risk.where(F.col("classificacao_risco") == "CRÍTICO")
    top = ranked_top(crit, [_desc("qtd_reclamacoes"), _asc("ano"), _asc("trimestre"),
                            _asc("instituicao_financeira")], k)
    return top.select(F.col("posicao").cast("int"), "ano", "trimestre", "instituicao_financeira",
                      "qtd_reclamacoes", "nota_ouvidoria", "taxa_reclamacoes_por_milhao")


def critical_risk_top10(spark: SparkSession, root: str) -> DataFrame:
    """Top ten CRÍTICO complaint rows by volume."""
    return critical_top(gold.complaints_with_risk(spark, root))


def latest_ranking(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The complaint ranking of the latest quarter present, top ``k``."""
    last = latest_period(ranking, "ano", "trimestre")
    return last.where(F.col("ranking_periodo") <= k).select(
        "ano", "trimestre", "instituicao_financeira", "qtd_reclamacoes", "indice",
        "taxa_reclamacoes_por_milhao", "ranking_periodo")


def latest_period_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Complaint ranking of the most recent quarter, found from the data."""
    raw = rows_of_latest_period(read_table(spark, root, "bank_complaint_extracts"),
                                trimmed("ano").cast("int"), first_char_int("trimestre"))
    return latest_ranking(gold.rank_complaints(silver.bank_complaints_typed(raw)))


def top_by_complaints(ranking: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` institutions with most complaints over all quarters."""
    per = ranking.groupBy("instituicao_financeira").agg(
        F.sum("qtd_reclamacoes").alias("total_reclamacoes"),
        F.count_distinct("ano", "trimestre").alias("trimestres"))
    top = ranked_top(per, [_desc("total_reclamacoes"), _asc("instituicao_financeira")], k)
    return top.select(F.col("posicao").cast("int"), "instituicao_financeira", "total_reclamacoes", "trimestres")


def top_institutions_by_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 institutions by complaints."""
    return top_by_complaints(gold.complaint_measures(silver.silver_bank_complaints(spark, root)))


def top_by_score(ombudsman: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` institutions with the highest mean final ombudsman score."""
    per = ombudsman.groupBy("instituicao_financeira").agg(
        (F.sum("nota_final") / F.count("nota_final")).alias("__mean"),
        exact_mean("nota_final", 2, "decimal(14,2)").alias("nota_media"),
        F.count(F.lit(1)).alias("periodos"))
    per = per.where(F.col("__mean").isNotNull())
    top = ranked_top(per, [_desc("__mean"), _asc("instituicao_financeira")], k)
    return top.select(F.col("posicao").cast("int"), "instituicao_financeira", "nota_media", "periodos")


def top_institutions_by_ombudsman_score(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 institutions by mean final ombudsman score."""
    return top_by_score(silver.silver_ombudsman(spark, root))


def top_by_upheld(evolution: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` institutions with most upheld irregularity complaints in the latest quarter."""
    last = latest_period(evolution, "ano", "trimestre")
    top = ranked_top(last, [_desc("total_procedentes"), _asc("instituicao_financeira")], k)
    return top.select(F.col("posicao").cast("int"), "ano", "trimestre", "instituicao_financeira",
                      "total_procedentes", "qtd_tipos_irregularidade")


def top_institutions_by_upheld_irregularities(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 institutions by upheld irregularity complaints in the latest quarter."""
    raw = rows_of_latest_period(read_table(spark, root, "bank_irregularity_rows"),
                                trimmed("ano").cast("int"), first_digit_run("trimestre", "int"))
    return top_by_upheld(gold.irregularity_evolution(silver.bank_irregularities_typed(raw)))


def latest_top_irregularities(top: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading irregularities of the latest quarter present."""
    return latest_period(top, "ano", "trimestre").where(F.col("rank_periodo") <= k)


def top_irregularities_latest_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Five irregularities with most upheld complaints in the latest quarter."""
    raw = rows_of_latest_period(read_table(spark, root, "bank_irregularity_rows"),
                                trimmed("ano").cast("int"), first_digit_run("trimestre", "int"))
    return latest_top_irregularities(gold.top_irregularities(silver.bank_irregularities_typed(raw)))


def scorecard(risk: DataFrame, evolution: DataFrame) -> DataFrame:
    """Complaints, rate, ombudsman score, risk tier and irregularities per institution and quarter."""
    left = risk.withColumn("__name", strip_marker("instituicao_financeira"))
    right = evolution.select(F.col("instituicao_financeira").alias("__r_name"), F.col("ano").alias("__r_ano"),
                             F.col("trimestre").alias("__r_tri"),
                             F.col("total_procedentes").alias("total_procedentes_irregularidades"),
                             "qtd_tipos_irregularidade")
    joined = left.join(right, (left["ano"] == right["__r_ano"]) & (left["trimestre"] == right["__r_tri"])
                       & (left["__name"] == right["__r_name"]), "left")
    return joined.select("ano", "trimestre", "instituicao_financeira", "qtd_reclamacoes",
                         "taxa_reclamacoes_por_milhao", "ranking_reclamacoes", "nota_ouvidoria",
                         "classificacao_risco", "total_procedentes_irregularidades", "qtd_tipos_irregularidade")


def institution_quarter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per complaint row."""
    return scorecard(gold.complaint_ombudsman_risk(spark, root), gold.institution_irregularity_evolution(spark, root))


# --- irregularity profiles -----------------------------------------------------


def profile(typed: DataFrame) -> DataFrame:
    """One-row profile of the bank irregularity data."""
    return typed.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("instituicao_financeira").alias("instituicoes"),
        F.count_distinct("irregularidade").alias("irregularidades"),
        F.count_distinct("ano", "trimestre").alias("periodos"),
        F.min("ano").alias("ano_min"), F.max("ano").alias("ano_max"),
        F.sum("qtd_procedentes").alias("total_procedentes"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, institutions, irregularity types, periods, years and upheld total."""
    return profile(silver.silver_bank_irregularities(spark, root))


def approx_distincts(typed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per quarter: approximate distinct institutions and types, exact rows.

    HyperLogLog++ sketches merge map-side, so a quarter dominated by one
    institution never concentrates rows in one task.  ``rsd`` 0.02 keeps the
    error within 5% at about 2.5 standard deviations.
    """
    return typed.groupBy("ano", "trimestre").agg(
        F.approx_count_distinct("instituicao_financeira", rsd).alias("qtd_instituicoes"),
        F.approx_count_distinct("irregularidade", rsd).alias("qtd_tipos"),
        F.count(F.lit(1)).alias("linhas"))


def approx_irregularity_distincts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-quarter distinct counts for dashboards."""
    return approx_distincts(silver.silver_bank_irregularities(spark, root))


# Default macro categories: keywords (lower case, accents removed) checked in
# order against the irregularity text folded the same way.  Texts matching
# none fall in the last category.
DEFAULT_MACRO_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Crédito", ("cheque especial", "credito consignado", "financiamento", "renegociacao de divida",
                 "emprestimo")),
    ("Cartões", ("cartao",)),
    ("Contas e salário", ("conta de pagamento", "encerramento de conta", "portabilidade de salario",
                          "conta corrente")),
    ("Pagamentos e câmbio", ("pix", "transferencia", "cambio")),
    ("Tarifas e cobranças", ("tarifa",)),
    ("Seguros e ofertas", ("seguro", "oferta nao solicitada")),
    ("Cadastro e atendimento", ("cadastro", "atendimento")),
)
DEFAULT_MACRO_OTHER = "Investimentos e outros"


def macro_category(text: Column, categories=DEFAULT_MACRO_CATEGORIES, other: str = DEFAULT_MACRO_OTHER) -> Column:
    """Macro category of an irregularity text, by the first matching keyword."""
    folded = F.lower(fold_to_ascii(text))
    expr = None
    for name, keywords in categories:
        cond = F.lit(False)
        for kw in keywords:
            cond = cond | F.coalesce(folded.contains(kw), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)


def macro_rollup(typed: DataFrame, categories=DEFAULT_MACRO_CATEGORIES,
                 other: str = DEFAULT_MACRO_OTHER) -> DataFrame:
    """Per quarter and macro category: types, institutions, rows, upheld and total complaints."""
    return (typed.withColumn("categoria_macro", macro_category(F.col("irregularidade"), categories, other))
            .groupBy("ano", "trimestre", "categoria_macro")
            .agg(F.count_distinct("irregularidade").alias("qtd_tipos_irregularidade"),
                 F.count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
                 F.count(F.lit(1)).alias("linhas"),
                 F.sum("qtd_procedentes").alias("total_procedentes"),
                 F.sum("qtd_total").alias("total_reclamacoes")))


def irregularity_macro_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Irregularities rolled up into eight macro categories per quarter."""
    return macro_rollup(silver.silver_bank_irregularities(spark, root))


# --- raw-table quality checks --------------------------------------------------


def row_counts_by_period(raw: DataFrame) -> DataFrame:
    """Raw rows per extraction year and quarter."""
    return raw.groupBy("ano_extracao", "periodo_extracao").agg(F.count(F.lit(1)).alias("linhas"))


def period_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per extraction period of the raw bank complaints."""
    return row_counts_by_period(read_table(spark, root, "bank_complaint_extracts"))


def period_labels(raw: DataFrame) -> DataFrame:
    """Sorted distinct quarter labels such as 2025T4.

    The position is numbered over the distinct labels only (one per quarter
    published), so the single ordered window never sees data rows.
    """
    year = F.nullif(F.trim(F.col("ano")), F.lit(""))
    quarter = F.nullif(F.regexp_extract(F.col("trimestre"), r"(\d+)", 1), F.lit(""))
    labels = raw.select(F.concat(year, F.lit("T"), quarter).alias("periodo")).where(
        F.col("periodo").isNotNull()).distinct()
    return labels.select(F.row_number().over(Window.orderBy("periodo")).cast("int").alias("ordem"), "periodo")


def distinct_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quarter labels present in the raw bank irregularity rows."""
    return period_labels(read_table(spark, root, "bank_irregularity_rows"))


def nulls_in_typed_complaints(typed: DataFrame) -> DataFrame:
    """NULLs produced by typing in key columns, counted in one pass."""
    return typed.agg(*[F.count_if(F.col(c).isNull()).alias(a) for c, a in [
        ("qtd_clientes_ccs", "ccs_nulls"), ("qtd_clientes_scr", "scr_nulls"), ("qtd_clientes_fgc", "fgc_nulls"),
        ("cnpj_if", "cnpj_nulls"), ("indice", "indice_nulls")]])


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of key typed bank complaint columns."""
    return nulls_in_typed_complaints(silver.silver_bank_complaints(spark, root))


def key_uniqueness(typed: DataFrame) -> DataFrame:
    """Rows against distinct complete business keys."""
    return typed.agg(F.count(F.lit(1)).alias("total_registros"),
                     F.count_distinct("ano", "trimestre", "instituicao_financeira").alias("chaves_unicas"))


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks one typed bank complaint row per business key."""
    return key_uniqueness(silver.silver_bank_complaints(spark, root))


def sample_of(typed: DataFrame, k: int = 10) -> DataFrame:
    """Any ``k`` typed rows that have a customer count."""
    return typed.where(F.col("qtd_clientes_fgc").isNotNull()).limit(k).select(
        "ano", "trimestre", "instituicao_financeira", "qtd_clientes_fgc", "data_carga")


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten typed bank complaint rows for a quick look."""
    return sample_of(silver.silver_bank_complaints(spark, root))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Business keys loaded more than once, with loads and copies."""
    return (raw.groupBy(trimmed("ano").cast("int").alias("ano"), first_char_int("trimestre").alias("trimestre"),
                        trimmed("instituicao_financeira").alias("instituicao_financeira"))
            .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("data_carga").alias("cargas"),
                 F.max(F.col("data_carga").cast("timestamp")).alias("ultima_carga"))
            .where(F.col("linhas") > 1))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated business keys in the raw bank complaints."""
    return duplicate_keys(read_table(spark, root, "bank_complaint_extracts"))






# --- trends --------------------------------------------------------------------


def rate_changes(ranking: DataFrame) -> DataFrame:
    """Per institution and quarter: the rate per million and its change since the
    institution's previous quarter present.

    The window is per institution in quarter order; after deduplication an
    institution has at most one row per quarter, so a window group is bounded
    by the number of quarters published, not by data volume.
    """
    w = Window.partitionBy("instituicao_financeira").orderBy(_asc("ano"), _asc("trimestre"))
    prev_rate = F.lag("taxa_reclamacoes_por_milhao").over(w)
    prev_year = F.lag("ano").over(w)
    prev_quarter = F.lag("trimestre").over(w)
    base = ranking.where(F.col("ano").isNotNull() & F.col("trimestre").isNotNull())
    return base.select(
        "ano", "trimestre", "instituicao_financeira", "qtd_reclamacoes", "taxa_reclamacoes_por_milhao",
        prev_year.alias("ano_anterior"), prev_quarter.alias("trimestre_anterior"),
        prev_rate.alias("taxa_anterior"),
        (F.col("taxa_reclamacoes_por_milhao") - prev_rate).cast("decimal(28,2)").alias("variacao"))


def quarterly_rate_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each institution's complaints per million customers between its quarters."""
    return rate_changes(gold.complaint_measures(silver.silver_bank_complaints(spark, root)))





def persistence_runs(typed: DataFrame, entity: str = "instituicao_financeira", period: str = "trimestre",
                     per_year: int = 4) -> DataFrame:
    """Runs of consecutive periods in which an entity reported the same irregularity.

    Rows are first reduced to one per (entity, irregularity, period), so each
    window group holds at most one row per period published.  A run is a
    gap-free sequence of period indexes (year * per_year + period), found as
    the islands of index minus row number.  Labels read like 2024T3 (or
    2024S1 for half-years).
    """
    keys = [entity, "irregularidade"]
    per_q = (typed.where(F.col("ano").isNotNull() & F.col(period).isNotNull()
                         & F.col(entity).isNotNull() & F.col("irregularidade").isNotNull())
             .groupBy(*keys, "ano", period).agg(F.sum("qtd_procedentes").alias("procedentes")))
    idx = F.col("ano") * per_year + F.col(period) - 1
    w = Window.partitionBy(*keys).orderBy(idx)
    islands = per_q.withColumn("__idx", idx).withColumn("__run", F.col("__idx") - F.row_number().over(w))
    runs = islands.groupBy(*keys, "__run").agg(
        F.min("__idx").alias("__first"), F.max("__idx").alias("__last"),
        F.count(F.lit(1)).alias("periodos"), F.sum("procedentes").alias("total_procedentes"))
    tag = "T" if per_year == 4 else "S"

    def label(c: str) -> Column:
        return F.concat((F.col(c) / per_year).cast("int").cast("string"), F.lit(tag),
                        ((F.col(c) % per_year) + 1).cast("string"))
    return runs.select(*keys, label("__first").alias("inicio"), label("__last").alias("fim"),
                       "periodos", "total_procedentes")


def irregularity_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive-quarter runs of each institution's irregularity types."""
    return persistence_runs(silver.silver_bank_irregularities(spark, root)) \
        .withColumnRenamed("periodos", "trimestres")


def consortium_irregularity_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive half-year runs of each administrator's irregularity types."""
    return persistence_runs(silver.silver_consortium_irregularities(spark, root), "administradora", "semestre", 2) \
        .withColumnRenamed("periodos", "semestres")


def score_changes(ombudsman: DataFrame) -> DataFrame:
    """Each institution's final score against its previous period of the same type.

    The window is per (institution, period type) in period order; typed rows
    are unique per period, so a group is bounded by the periods published.
    """
    w = Window.partitionBy("instituicao_financeira", "tipo_periodo").orderBy(_asc("ano"), _asc("periodo"))
    base = ombudsman.where(F.col("ano").isNotNull() & F.col("periodo").isNotNull())
    prev = F.lag("nota_final").over(w)
    return base.select("ano", "periodo", "tipo_periodo", "instituicao_financeira", "nota_final",
                       F.lag("ano").over(w).alias("ano_anterior"), F.lag("periodo").over(w).alias("periodo_anterior"),
                       prev.alias("nota_anterior"),
                       (F.col("nota_final") - prev).cast("decimal(11,6)").alias("variacao"))


def ombudsman_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each institution's final ombudsman score between its periods."""
    return score_changes(silver.silver_ombudsman(spark, root))





def consortium_rate_changes(ranking: DataFrame) -> DataFrame:
    """Per administrator and half-year: complaints per million members and the
    change since the administrator's previous half-year present.

    After deduplication an administrator has one row per half-year, so each
    window group is bounded by the half-years published.
    """
    w = Window.partitionBy("administradora").orderBy(_asc("ano"), _asc("semestre"))
    prev = F.lag("taxa_reclamacoes_por_milhao").over(w)
    base = ranking.where(F.col("ano").isNotNull() & F.col("semestre").isNotNull())
    return base.select(
        "ano", "semestre", "administradora", "qtd_total_reclamacoes", "taxa_reclamacoes_por_milhao",
        F.lag("ano").over(w).alias("ano_anterior"), F.lag("semestre").over(w).alias("semestre_anterior"),
        prev.alias("taxa_anterior"),
        (F.col("taxa_reclamacoes_por_milhao") - prev).cast("decimal(28,2)").alias("variacao"))


def consortium_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each administrator's complaints per million members between half-years."""
    return consortium_rate_changes(gold.consortium_measures(silver.silver_consortium_complaints(spark, root)))


def catalogue_changes(catalog: DataFrame) -> DataFrame:
    """Irregularity types that entered or left the catalogue between consecutive years present.

    Years are reduced to the distinct (year, type) pairs first; the previous
    year present comes from a window over the distinct years (a handful of
    rows).  A type is 'incluida' in a year when the previous year present
    lacked it, 'excluida' when the previous year had it and this year does not.
    """
    pairs = catalog.where(F.col("ano").isNotNull() & F.col("irregularidade").isNotNull()) \
        .select("ano", "irregularidade").distinct()
    years = pairs.select("ano").distinct()
    prev_of = years.select("ano", F.lag("ano").over(Window.orderBy("ano")).alias("ano_anterior")) \
        .where(F.col("ano_anterior").isNotNull())
    this_year = pairs.join(prev_of, "ano")
    prev_pairs = pairs.select(F.col("ano").alias("ano_anterior"), "irregularidade")
    added = this_year.join(prev_pairs, ["ano_anterior", "irregularidade"], "left_anti") \
        .select("ano", "ano_anterior", "irregularidade", F.lit("incluida").alias("mudanca"))
    carried = prev_of.join(prev_pairs, "ano_anterior")
    dropped = carried.join(pairs, ["ano", "irregularidade"], "left_anti") \
        .select("ano", "ano_anterior", "irregularidade", F.lit("excluida").alias("mudanca"))
    return added.unionByName(dropped)


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Irregularity types added to or dropped from the catalogue, year against previous year."""
    return catalogue_changes(silver.silver_irregularity_catalog(spark, root))


BUILDERS = {
    "ombudsman_match_coverage": ombudsman_match_coverage,
    "risk_tier_distribution": risk_tier_distribution,
    "critical_risk_top10": critical_risk_top10,
    "latest_period_ranking": latest_period_ranking,
    "top_institutions_by_complaints": top_institutions_by_complaints,
    "top_institutions_by_ombudsman_score": top_institutions_by_ombudsman_score,
    "top_institutions_by_upheld_irregularities": top_institutions_by_upheld_irregularities,
    "top_irregularities_latest_quarter": top_irregularities_latest_quarter,
    "institution_quarter_scorecard": institution_quarter_scorecard,
    "dataset_profile": dataset_profile,
    "period_row_counts": period_row_counts,
    "distinct_period_labels": distinct_period_labels,
    "null_profile": null_profile,
    "key_uniqueness_check": key_uniqueness_check,
    "duplicate_key_report": duplicate_key_report,
    "quarterly_rate_change": quarterly_rate_change,
    "irregularity_persistence": irregularity_persistence,
    "consortium_irregularity_persistence": consortium_irregularity_persistence,
    "ombudsman_score_trend": ombudsman_score_trend,
    "consortium_rate_trend": consortium_rate_trend,
    "catalog_changes": catalog_changes,
}
"""Report builders by name."""
