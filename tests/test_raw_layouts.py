"""Legal but awkward CSV lines, columns of later layouts, and the joined risk rows."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regrank.plans import gold, reports, silver
from regrank.plans.raw_guard import FailedFetchError, refuse_unfetched
from regrank.sources import api, fetch, files
from regrank.sources.delimited import explode_delimited, header_cells_at
from regrank.streaming.file_ingest import folder_listing_stream

# made-up lines: blank first fields, quotes within a field, doubled quotes, a very long field
LINES = [";2024;A", 'Banco "X" S.A.;1;B', '"a;b ""c""";2;"D"', ";;", '"";3;', '"' + "q" * 200_000 + '";4;E', 'x"y;5;"F"']


def test_fields_match_the_csv_module(spark):
    # the csv module reads a quote inside a bare field as an ordinary character, as these files mean it
    csv.field_size_limit(1 << 20)
    body = "\r\n".join(["Indice;Ano;Nome", *LINES]).encode("latin-1")
    df = spark.createDataFrame([(bytearray(body),)], "body binary")
    got = [tuple(r) for r in explode_delimited(df, "body", ["indice", "ano", "nome"]).collect()]
    assert got == [tuple(r) for r in csv.reader(LINES, delimiter=";")]


@pytest.mark.parametrize("header, cells", [
    (';"Trimestre";"Instituição financeira"', ["", "Trimestre", "Instituição financeira"]),
    (' " Ano " ; Nome ;;', ["Ano", "Nome", "", ""]), ('"A"', ["A"])])
def test_header_cells(spark, header, cells):
    df = spark.createDataFrame([(bytearray((header + "\n1").encode("latin-1")),)], "body binary")
    assert df.select(header_cells_at("body")).first()[0] == cells


def _responses(spark, rows):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, feed, year, 1, "T", "u", status, None, bytearray(body.encode("latin-1")), at)
         for i, (feed, year, status, body) in enumerate(rows)], fetch.RESPONSE_SCHEMA)


def test_columns_of_the_2024_layout_reach_the_typed_tables(spark):
    old = "Ano;Trimestre;Instituição financeira;Quantidade total de reclamações\n2023;1º;A;5"
    new = "Ano;Trimestre;Instituição financeira;Quantidade total de reclamações respondidas\n2024;1º;A;7"
    responses = _responses(spark, [(api.BANK_FEED, 2023, 200, old), (api.BANK_FEED, 2024, 200, new)])
    typed = silver.bank_complaints_typed(api.bank_complaint_rows(responses, every_column=True))
    got = {r.ano: r.qtd_reclamacoes for r in gold.complaint_measures(typed).collect()}
    assert got == {2023: 5, 2024: 7}


def test_a_retried_period_no_longer_blocks_the_table(spark, tmp_path):
    def quarters(rows):
        return _responses(spark, rows).withColumn("periodo", F.explode(F.array(*map(F.lit, (1, 2, 3, 4)))))

    failed = [(api.BANK_FEED, 2023, 503, "")]
    spark.range(1).write.parquet(str(tmp_path / "t.parquet"))
    with pytest.raises(FailedFetchError):
        refuse_unfetched(spark, quarters(failed), api.BANK_FEED, str(tmp_path), "t", bank_years=(2023, 2023))
    refuse_unfetched(spark, quarters(failed + [(api.BANK_FEED, 2023, 200, "a")]), api.BANK_FEED, str(tmp_path), "t",
                     bank_years=(2023, 2023))


def test_request_ids_differ_between_runs(spark):
    grid = fetch.period_grid(spark, "f", 2020, 2021, 4, "T", "u{ano}{periodo}{tipo}")
    ids = [r.request_id for _ in range(2) for r in fetch.fetch(grid, lambda url, timeout: (200, b"x")).collect()]
    assert len(set(ids)) == 16 and min(ids) >= 0


def test_folder_stream_starts(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x")
    query = (folder_listing_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("landed")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r.file_name for r in spark.table("landed").collect()] == ["a.csv"]


def test_risk_rows_and_the_reports_on_them(spark):
    when = dt.datetime(2026, 1, 1)
    columns = "ano int, trimestre int, categoria string, tipo string, cnpj_if string, instituicao_financeira string, " \
              "qtd_reclamacoes bigint, indice decimal(10,2), taxa_reclamacoes_por_milhao decimal(18,2), " \
              "ranking_periodo int, data_carga timestamp"
    ranked = spark.createDataFrame(
        [(2019, 1, "c", "t", None, name, n, Decimal("1"), None, i + 1, when)
         for i, (name, n) in enumerate([("A (conglomerado)", 2000), ("B", 10), ("C", None)])], columns)
    score = "ano int, periodo int, tipo_periodo string, instituicao_financeira string, nota_final decimal(5,2), " \
            "nota_prazo decimal(5,2), nota_qualidade decimal(5,2), tempo_medio_respostas decimal(5,2), " \
            "num_respostas_fornecidas bigint, num_respostas_atrasadas bigint, qtd_reclamacoes_encerradas bigint, " \
            "adesao_consumidor_gov string"
    scores = spark.createDataFrame(
        [(2019, 1, kind, name, Decimal(mark), None, None, None, 1, 0, 1, "SIM")
         for kind, name, mark in (("T", "A", "2.5"), ("S", "B", "9"), ("T", "b", "9"))], score)
    risk = gold.enrich_with_ombudsman(ranked, scores).cache()
    got = {r.instituicao_financeira: (r.ranking_reclamacoes, r.nota_ouvidoria, r.tem_dado_ouvidoria) for r in risk.collect()}
    assert got == {"A (conglomerado)": (1, Decimal("2.50"), 1), "B": (2, None, 0), "C": (3, None, 0)}
    assert [tuple(r)[:2] for r in reports.tier_distribution(risk).collect()] == [("ALTO", 1)]  # only rows with a score


def test_half_year_catalogue_rows_keep_their_period(spark):
    body = "Ano;Trimestre;Semestre;Tipo;Irregularidade;Aplicação\n2023;;1º semestre;t;i;a"
    listing = spark.createDataFrame(
        [("downloads/2023/c.csv", "c.csv", 9, dt.datetime(2026, 1, 1), bytearray(body.encode("latin-1")))],
        "path string, file_name string, length long, modification_time timestamp, content binary")
    row = silver.irregularity_catalog_typed(files.catalog_load(listing, "2026-01-01T00:00:00", every_column=True)).first()
    assert (row.periodo, row.tipo_periodo) == (1, "S")
