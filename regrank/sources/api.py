"""Jobs over the log of fetched HTTP responses.

The loader requests one extract per feed and period and logs every request
with its status and body (``api_responses``).  These functions turn that log
into raw tables, period lists and fetch diagnostics.  Bodies are parsed on
the executors; a period's work grows with its responses, not with the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.sources.delimited import decoded, explode_delimited, layout_of, line_count, other_columns

# Feed names in the fetch log.
BANK_FEED = "reclamacoes_bancos"
OMBUDSMAN_FEED = "ouvidorias"
CONSORTIUM_FEED = "consorcios"
OMBUDSMAN_PERIODS_FEED = "periodos_ouvidoria"
CATALOG_FEED = "catalogo_periodos"
DATA_FEEDS = (BANK_FEED, OMBUDSMAN_FEED, CONSORTIUM_FEED)
CSV_FEEDS = (BANK_FEED, CONSORTIUM_FEED)

# Raw columns of the bank complaint feed; the last five are published from 2024 on.
BANK_RAW_COLUMNS = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "indice",
    "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
    "quantidade_total_de_clientes_ccs_e_scr", "quantidade_de_clientes_ccs", "quantidade_de_clientes_scr",
    "quantidade_de_clientes_fgc", "quantidade_total_de_reclamacoes_respondidas",
    "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas", "quantidade_de_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_procedentes_extrapoladas", "quantidade_total_de_reclamacoes_analisadas",
)

# Raw columns of the consortium complaint feed.
CONSORTIUM_RAW_COLUMNS = (
    "ano", "semestre", "cnpj_ac", "administradora_de_consorcio", "indice",
    "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
    "quantidade_de_clientes_consorciados",
)

# Ombudsman JSON fields and their column names.
OMBUDSMAN_FIELDS = {
    "Ano": "ano", "Periodo": "periodo", "TipoPeriodo": "tipo_periodo", "Categoria": "categoria",
    "Tipo": "tipo", "CnpjIf": "cnpj_if", "InstituicaoFinanceira": "instituicao_financeira",
    "NumeroRespostasFornecidas": "num_respostas_fornecidas",
    "NumeroRespostasAtrasadas": "num_respostas_atrasadas",
    "TempoMedioRespostas": "tempo_medio_respostas",
    "QuantidadeReclamacoesProcQualid": "qtd_reclamacoes_proc_qualid",
    "QuantidadeReclamacoesEncerradas": "qtd_reclamacoes_encerradas",
    "QuantidadeReclamacoesProcOuvidoria": "qtd_reclamacoes_proc_ouvidoria",
    "AdesaoConsumidorGov": "adesao_consumidor_gov",
    "NotaPrazo": "nota_prazo", "NotaQualidade": "nota_qualidade", "NotaFinal": "nota_final",
}

BANK_INSTITUTION_TYPE = "Bancos e financeiras"
CONSORTIUM_CATALOG_TYPE = "Consorcios"


def ok_bodies(responses: DataFrame, feed: str) -> DataFrame:
    """Status-200 responses of ``feed`` with a non-empty body."""
    return responses.where((F.col("feed") == feed) & (F.col("status") == 200)
                           & F.col("body").isNotNull() & (F.octet_length("body") > 0))


def failed(responses: DataFrame) -> Column:
    """A request failed: no status (timeout, transport error) or not 200/204."""
    return F.col("status").isNull() | ~F.col("status").isin(200, 204)


# --- CSV feeds -----------------------------------------------------------------


def bank_complaint_rows(responses: DataFrame, every_column: bool = False) -> DataFrame:
    """Raw bank complaint rows: one per data line of every good response.

    ``every_column`` also keeps the columns that later layouts added.
    """
    bodies = ok_bodies(responses, BANK_FEED)
    columns = [*BANK_RAW_COLUMNS, *(other_columns(bodies, "body", BANK_RAW_COLUMNS) if every_column else ())]
    rows = explode_delimited(bodies, "body", columns,
                             keep=[F.col("ano").alias("__ano"), F.col("periodo").alias("__periodo"),
                                   F.col("requested_at").alias("__at")])
    return rows.select(*columns,
                       F.col("__ano").cast("int").alias("ano_extracao"),
                       F.col("__periodo").cast("int").alias("periodo_extracao"),
                       F.lit(BANK_INSTITUTION_TYPE).alias("tipo_instituicao"),
                       F.col("__at").cast("timestamp").alias("data_carga"))


def consortium_bodies(responses: DataFrame, periods: DataFrame) -> DataFrame:
    """Good consortium responses for the periods the catalogue offers to consortia.

    ``periods`` is :func:`consortium_periods` (text ``ano`` and ``periodo``).
    """
    wanted = periods.select(F.col("ano").cast("int").alias("__c_ano"),
                            F.col("periodo").cast("int").alias("__c_periodo")).distinct()
    bodies = ok_bodies(responses, CONSORTIUM_FEED)
    return bodies.join(wanted, (bodies["ano"] == wanted["__c_ano"])
                       & (bodies["periodo"] == wanted["__c_periodo"]), "left_semi")


def consortium_complaint_rows(responses: DataFrame, periods: DataFrame, every_column: bool = False) -> DataFrame:
    """Raw rows of :func:`consortium_bodies`."""
    bodies = consortium_bodies(responses, periods)
    columns = [*CONSORTIUM_RAW_COLUMNS, *(other_columns(bodies, "body", CONSORTIUM_RAW_COLUMNS) if every_column else ())]
    rows = explode_delimited(bodies, "body", columns,
                             keep=[F.col("ano").alias("__ano"), F.col("periodo").alias("__periodo"),
                                   F.col("requested_at").alias("__at")])
    return rows.select(*columns,
                       F.col("__ano").cast("int").alias("_ano_extracao"),
                       F.col("__periodo").cast("int").alias("_periodo_extracao"),
                       F.col("__at").cast("timestamp").alias("_data_carga"))


def header_layouts(responses: DataFrame, feeds: Sequence[str] = CSV_FEEDS) -> DataFrame:
    """Column layouts used by the CSV feeds, with how many responses and which years."""
    good = responses.where(F.col("feed").isin(*feeds) & (F.col("status") == 200)
                           & F.col("body").isNotNull() & (F.octet_length("body") > 0))
    return (good.select("feed", "ano", layout_of("body").alias("layout"))
            .groupBy("feed", "layout")
            .agg(F.count(F.lit(1)).alias("respostas"),
                 F.min("ano").cast("int").alias("ano_min"), F.max("ano").cast("int").alias("ano_max")))


# --- JSON feeds ----------------------------------------------------------------

_OMBUDSMAN_SCHEMA = T.StructType([T.StructField("value", T.ArrayType(T.StructType(
    [T.StructField(k, T.StringType()) for k in OMBUDSMAN_FIELDS])))])

_PERIODS_SCHEMA = T.StructType([T.StructField("value", T.ArrayType(T.StructType([
    T.StructField("Ano", T.StringType()), T.StructField("Periodo", T.StringType()),
    T.StructField("TipoPeriodo", T.StringType())])))])

_CATALOG_SCHEMA = T.StructType([T.StructField("anos", T.ArrayType(T.StructType([
    T.StructField("ano", T.StringType()),
    T.StructField("periodicidades", T.ArrayType(T.StructType([
        T.StructField("periodicidade", T.StringType()),
        T.StructField("periodos", T.ArrayType(T.StructType([
            T.StructField("periodo", T.StringType()),
            T.StructField("tipos", T.ArrayType(T.StructType([T.StructField("tipo", T.StringType())]))),
        ]))),
    ]))),
])))])


def _json(body: str, schema: T.StructType) -> Column:
    return F.from_json(decoded(body, "UTF-8"), schema)


def _int_text(c: Column) -> Column:
    return F.nullif(F.trim(c), F.lit("")).cast("int")


def ombudsman_rows(responses: DataFrame) -> DataFrame:
    """Raw ombudsman rows: one per element of each good response's value array.

    Fields other than year and period keep their JSON text (numbers as
    written); JSON null or a missing field gives NULL.
    """
    good = responses.where((F.col("feed") == OMBUDSMAN_FEED) & (F.col("status") == 200)
                           & F.col("body").isNotNull())
    elems = good.select(F.explode(_json("body", _OMBUDSMAN_SCHEMA).getField("value")).alias("r"),
                        F.col("requested_at").alias("__at")).where(F.col("r").isNotNull())
    cols = []
    for src, dst in OMBUDSMAN_FIELDS.items():
        c = F.col("r").getField(src)
        cols.append((_int_text(c) if dst in ("ano", "periodo") else c).alias(dst))
    return elems.select(*cols, F.col("__at").cast("timestamp").alias("data_carga"))


def ombudsman_periods(responses: DataFrame) -> DataFrame:
    """Distinct (ano, periodo, tipo_periodo) published by the period discovery call."""
    good = responses.where((F.col("feed") == OMBUDSMAN_PERIODS_FEED) & (F.col("status") == 200)
                           & F.col("body").isNotNull())
    e = good.select(F.explode(_json("body", _PERIODS_SCHEMA).getField("value")).alias("e"))
    out = e.select(_int_text(F.col("e.Ano")).alias("ano"), _int_text(F.col("e.Periodo")).alias("periodo"),
                   F.col("e.TipoPeriodo").alias("tipo_periodo"))
    return out.dropna().distinct()


def consortium_periods(responses: DataFrame, kind: str = CONSORTIUM_CATALOG_TYPE) -> DataFrame:
    """Distinct (ano, periodicidade, periodo), as text, that the catalogue offers to ``kind``."""
    good = responses.where((F.col("feed") == CATALOG_FEED) & (F.col("status") == 200)
                           & F.col("body").isNotNull())
    anos = good.select(F.explode(_json("body", _CATALOG_SCHEMA).getField("anos")).alias("a"))
    per = anos.select(F.col("a.ano").alias("ano"), F.explode("a.periodicidades").alias("p"))
    prd = per.select("ano", F.col("p.periodicidade").alias("periodicidade"), F.explode("p.periodos").alias("q"))
    typ = prd.select("ano", "periodicidade", F.col("q.periodo").alias("periodo"),
                     F.explode("q.tipos").alias("t"))
    return typ.where(F.col("t.tipo") == kind).select("ano", "periodicidade", "periodo").distinct()


# --- fetch diagnostics ---------------------------------------------------------


def record_count() -> Column:
    """Records in a response row: data lines (CSV) or value elements (JSON); 0 unless its status is 200."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("body").isNotNull()
    json_n = F.coalesce(F.size(_json("body", _OMBUDSMAN_SCHEMA).getField("value")).cast("bigint"), F.lit(0))
    csv_n = line_count(decoded("body"))
    n = F.when(~ok, F.lit(0)).when(F.col("feed") == OMBUDSMAN_FEED, json_n) \
         .otherwise(F.coalesce(csv_n, F.lit(0)))
    return F.greatest(n, F.lit(0)).cast("bigint")


def records_per_response(responses: DataFrame, feeds: Sequence[str] = DATA_FEEDS) -> DataFrame:
    """Records that each data-feed response yielded, as :func:`record_count` counts them."""
    return responses.where(F.col("feed").isin(*feeds)).select(
        "request_id", "feed", "ano", "periodo", "tipo_periodo", "status", record_count().alias("registros"))


def extraction_summary_of(responses: DataFrame) -> DataFrame:
    """Per data feed: periods with data, periods without, total records."""
    per_period = (records_per_response(responses)
                  .groupBy("feed", "ano", "periodo", "tipo_periodo")
                  .agg(F.max(F.col("registros") > 0).alias("tem_dados"),
                       F.sum("registros").alias("registros")))
    return (per_period.groupBy("feed")
            .agg(F.count_if(F.col("tem_dados")).alias("periodos_com_dados"),
                 F.count_if(~F.col("tem_dados")).alias("periodos_sem_dados"),
                 F.sum("registros").cast("bigint").alias("total_registros")))


def failed_requests_of(responses: DataFrame) -> DataFrame:
    """Every request that timed out or returned a status other than 200 or 204."""
    return responses.where(failed(responses)).select(
        "request_id", "feed", F.col("ano").cast("int").alias("ano"), F.col("periodo").cast("int").alias("periodo"),
        "tipo_periodo", F.col("status").cast("int").alias("status"), "error")


def expected_periods(responses: DataFrame, bank_years: tuple[int, int] = (2017, 2026)) -> DataFrame:
    """Periods each data feed should have: the bank grid, and the discovered periods."""
    spark = responses.sparkSession
    first, last = bank_years
    # One row per (year, quarter) from a single range: row i is year first + i // 4.
    bank = spark.range((last - first + 1) * 4).select(
        F.lit(BANK_FEED).alias("feed"),
        (F.lit(first) + (F.col("id") / 4).cast("int")).cast("int").alias("ano"),
        ((F.col("id") % 4) + 1).cast("int").alias("periodo"),
        F.lit("T").alias("tipo_periodo"))
    ombud = ombudsman_periods(responses).select(F.lit(OMBUDSMAN_FEED).alias("feed"), "ano", "periodo",
                                                "tipo_periodo")
    cons = consortium_periods(responses).select(
        F.lit(CONSORTIUM_FEED).alias("feed"), _int_text(F.col("ano")).alias("ano"),
        _int_text(F.col("periodo")).alias("periodo"),
        F.when(F.lower(F.col("periodicidade")).startswith("sem"), F.lit("S"))
         .when(F.lower(F.col("periodicidade")).startswith("tri"), F.lit("T")).alias("tipo_periodo"))
    cons = cons.where(F.col("tipo_periodo") == "S")
    return bank.unionByName(ombud).unionByName(cons).distinct()


def refetch_manifest_of(responses: DataFrame, bank_years: tuple[int, int] = (2017, 2026)) -> DataFrame:
    """Expected periods not yet fetched successfully, with attempts and last status.

    A period is done once any request for it returned 200 or 204, so the list
    shrinks as a restarted run succeeds.  The small bank grid (years x 4) is
    the only generated input; it is joined to the log like the discovered
    periods.
    """
    expected = expected_periods(responses, bank_years)
    keys = ["feed", "ano", "periodo", "tipo_periodo"]
    reqs = responses.where(F.col("feed").isin(*DATA_FEEDS)).select(
        "feed", F.col("ano").cast("int").alias("ano"), F.col("periodo").cast("int").alias("periodo"),
        "tipo_periodo", "status", "requested_at", "request_id")
    per = (reqs.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.max(F.col("status").isin(200, 204)).alias("done"),
                F.max(F.struct("requested_at", "request_id", "status")).getField("status").alias("last_status")))
    joined = expected.join(per, keys, "left")
    return (joined.where(F.coalesce(F.col("done"), F.lit(False)) == F.lit(False))
            .select(*keys, F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last_status").cast("int").alias("last_status")))
