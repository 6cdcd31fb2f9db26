"""Expected rows worked out by hand for jobs over files, loads, versions, entities and risk."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regrank.operators.dedup import latest_per_key
from regrank.plans import entities, history, layouts, reports, silver, star, topics, upsert
from regrank.sources import api, fetch, files
from regrank.sources.tables import read_table

DAYS = [dt.datetime(2026, 1, d) for d in range(1, 8)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _listing(spark, bodies):
    return spark.createDataFrame(
        [(f"downloads/{name}", name.split("/")[-1], len(body), DAYS[0], bytearray(body.encode("latin-1"))) for name, body in bodies],
        "path string, file_name string, length long, modification_time timestamp, content binary")


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, feed, year, period, "S", "u", 200, None, bytearray(body.encode("latin-1")), DAYS[0])
         for i, (feed, year, period, body) in enumerate(rows)], fetch.RESPONSE_SCHEMA)


# --- versions and files -------------------------------------------------------


def test_versions_of_complaint_figures(spark):
    loads = [(2020, "A", 5, DAYS[0]), (2020, "A", 5, DAYS[1]), (2020, "A", 7, DAYS[2]), (2020, "A", None, DAYS[2]),
             (2020, "A", 5, DAYS[3]), (2020, "A", 5, DAYS[3]), (None, None, None, DAYS[4]), (None, None, None, DAYS[5])]
    typed = spark.createDataFrame(
        [(year, 1, name, n, None, 9, None, at) for year, name, n, at in loads],
        "ano int, trimestre int, instituicao_financeira string, qtd_total_reclamacoes long, "
        "qtd_total_reclamacoes_respondidas long, qtd_total_clientes_ccs_scr long, indice decimal(10,2), data_carga timestamp")
    got = history.versions_of(typed.repartition(3)).select("ano", "versao", "qtd_reclamacoes", "valido_desde", "valido_ate")
    assert _rows(got) == sorted([(2020, 1, 5, DAYS[0], DAYS[2]), (2020, 2, 7, DAYS[2], DAYS[3]), (2020, 3, 5, DAYS[3], None),
                                 (None, 1, None, DAYS[4], None)], key=repr)


def test_every_row_of_a_file_is_accounted_for(spark):
    old, new = "2026-01-01T00:00:00", "2026-02-01T00:00:00"
    raw = spark.createDataFrame([("k1", "a", old), ("k1", "a", old), ("k2", "a", old), ("k1", "b", new), (None, "a", old),
                                 (None, "c", old), ("k1", "c", old)], "k string, _arquivo_origem string, _data_carga string")
    assert _rows(history.balance_of(raw, [F.col("k")])) == [
        ("a", old, 4, 1, 2, 1), ("b", new, 1, 1, 0, 0), ("c", old, 2, 1, 1, 0)]


def test_kept_rows_equal_the_typed_table(spark, odd):
    kept = {r.tabela: r.n for r in history.file_row_balance(spark, odd).groupBy("tabela").agg(F.sum("mantidas").alias("n")).collect()}
    assert kept["bank_irregularity_rows"] == silver.silver_bank_irregularities(spark, odd).count()
    assert kept["conglomerate_complaint_rows"] == silver.silver_conglomerate_complaints(spark, odd).count()


def test_rebuilt_layouts_keep_every_column(spark, tmp_path):
    bank = [(api.BANK_FEED, 2023, 1, "Ano;Nome;\n2023; ;x\n2023;A;y"), (api.BANK_FEED, 2024, 1, "Nome;Ano;Nova\nA;2024;1"),
            (api.BANK_FEED, 2025, 1, "Ano;Vazia")]
    catalog = "Ano;Tipo;Irregularidade;Aplicação"
    got = layouts.rebuild_layouts(spark, _responses(spark, bank), _listing(spark, [("c.csv", catalog), ("x.csv", "a;b\n1;2")]),
                                  str(tmp_path), "2026-01-01T00:00:00")
    name = f"api_{api.BANK_FEED}"
    assert _rows(got.where(F.col("conjunto") == name)) == [
        (name, "ano", 3, 3, 2, 2023, 2024), (name, "nome", 3, 2, 1, 2023, 2024), (name, "nova", 3, 1, 1, 2024, 2024),
        (name, "vazia", 3, 0, 0, None, None)]
    assert _rows(got.where(F.col("conjunto") == files.CATALOG)) == [
        (files.CATALOG, c, 0, 0, 0, None, None) for c in ("ano", "aplicacao", "irregularidade", "tipo")]
    assert got.select("conjunto").distinct().count() == 2


@pytest.mark.parametrize("load, header, lines, kept", [
    (files.consortium_irregularity_load, "Ano;Semestre;Administradora de consórcio;Irregularidade", "2024;{p};A;i", ("semestre_num", 2)),
    (files.conglomerate_load, "Ano;Trimestre;Conglomerado;Instituição financeira;Índice", "2024;{p};G;A;1", ("trimestre_num", 2)),
    (files.catalog_load, "Ano;Trimestre;Tipo;Irregularidade;Aplicação", "2024;{p};t;i;a", ("trimestre_num", 2))])
def test_file_loads_keep_the_greatest_file_per_key(spark, load, header, lines, kept):
    one, two = (lines.replace("{p}", p) for p in ("2º", "x"))
    listing = _listing(spark, [("2024/a.csv", f"{header}\n{one}\n{one}"), ("2024/b.csv", f"{header}\r\n{one}\r\n{two}\r\n")])
    got = load(listing, "now").select(kept[0], "_arquivo_origem", "_data_carga")
    assert _rows(got) == [(2, "b.csv", "now"), (None, "b.csv", "now")]


def test_consortium_rows_of_offered_periods_only(spark):
    body = "Ano;Semestre;Administradora de consórcio\n2024; 1º ;\"A;B\"\n\n2024; 1º ;\"A;B\""
    responses = _responses(spark, [(api.CONSORTIUM_FEED, 2024, 1, body), (api.CONSORTIUM_FEED, 2024, 2, body)])
    periods = spark.createDataFrame([("2024", "1"), ("2024", "1")], "ano string, periodo string")
    got = api.consortium_complaint_rows(responses, periods).select(
        "semestre", "administradora_de_consorcio", "indice", "_ano_extracao", "_periodo_extracao", "_data_carga")
    assert _rows(got) == [(" 1º ", "A;B", None, 2024, 1, DAYS[0])] * 2


def test_ingestion_summaries(spark):
    log = spark.createDataFrame([("p1", "a", "2024", "t", 3, "processado", "now"), ("p2", "b", "2024", "t", 4, "processado", "now"),
                                 ("p3", "c", "2025", "desconhecido", 1, "nao_classificado", "now"), ("p4", "d", "2025", "erro", 0, "erro", "now")],
                                files.LOG_SCHEMA)
    assert _rows(files.ingestion_summary_of(log)) == [("desconhecido", "nao_classificado", 1, 1), ("erro", "erro", 1, 0), ("t", "processado", 2, 7)]
    assert _rows(files.ingestion_by_year_of(log)) == [("2024", 2, 7, 0, 0), ("2025", 2, 1, 1, 1)]


@pytest.mark.parametrize("cutoff", [None, "1999-01-01", "2099-01-01"])
def test_merged_loads_equal_the_table_built_at_once(spark, odd, cutoff):
    whole = silver.silver_bank_complaints(spark, odd)
    assert _rows(upsert.silver_complaints_upsert(spark, odd, cutoff).select(*whole.columns)) == _rows(whole)


def test_an_interrupted_merge_changes_nothing(spark, odd, tmp_path, monkeypatch):
    raw, table = read_table(spark, odd, "bank_complaint_extracts"), str(tmp_path / "t")
    upsert.merge_complaints(spark, table, raw.where("trimestre LIKE '1%'"))
    before = _rows(upsert.read_complaints(spark, table))

    class Broken:
        """Stands for the merged rows; some of them fail while they are written."""

        def __init__(self, merged):
            self.merged = merged

        def checkpoint(self):
            fail = F.when(F.col("ano") == 2024, F.raise_error(F.lit("made up to fail"))).otherwise(F.col("categoria"))
            return self.merged.withColumn("categoria", fail)

    with monkeypatch.context() as m:
        m.setattr(upsert, "latest_per_key", lambda *a: Broken(latest_per_key(*a)))
        with pytest.raises(Exception, match="made up to fail"):
            upsert.merge_typed(spark, table, upsert.type_bank_complaints(
                raw.withColumn("_ordem", upsert.ordering(raw)), extra=(F.col("_ordem"),)))
    assert before and _rows(upsert.read_complaints(spark, table)) == before
    upsert.merge_complaints(spark, table, raw)
    whole = silver.silver_bank_complaints(spark, odd)
    assert _rows(upsert.read_complaints(spark, table).select(*whole.columns)) == _rows(whole)


def test_a_merge_writes_few_files(spark, odd, tmp_path):
    raw, table = read_table(spark, odd, "bank_complaint_extracts"), str(tmp_path / "t")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream
    try:
        upsert.merge_complaints(spark, table, raw)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    quarters = spark.read.parquet(table).select(*upsert.PARTITIONS).distinct().count()
    assert len(list((tmp_path / "t").rglob("*.parquet"))) < quarters + int(spark.conf.get("spark.sql.shuffle.partitions"))


# --- risk reports -------------------------------------------------------------


def test_reports_on_risk_rows(spark):
    rows = [(2024, 1, "A (conglomerado)", 1500, Decimal("1.5"), 1, "CRÍTICO"), (2024, 1, "B", 3001, Decimal("1"), 1, "CRÍTICO"),
            (2023, 4, "C", 1500, Decimal("1.005"), 1, "CRÍTICO"), (2024, 1, "D", 5, Decimal("4"), 1, "BAIXO"), (2024, 1, "E", 5, None, 0, None)]
    risk = spark.createDataFrame(
        rows, "ano int, trimestre int, instituicao_financeira string, qtd_reclamacoes bigint, nota_ouvidoria decimal(10,6), "
              "tem_dado_ouvidoria int, classificacao_risco string").withColumns(
        {"taxa_reclamacoes_por_milhao": F.lit(None).cast("decimal(27,2)"), "ranking_reclamacoes": F.lit(1)})
    assert _rows(reports.match_coverage(risk)) == [(5, 4, Decimal("80.0"))]
    assert [tuple(r) for r in reports.tier_distribution(risk).collect()] == [
        ("CRÍTICO", 3, 2000.0, Decimal("1.17")), ("BAIXO", 1, 5.0, Decimal("4.00"))]
    assert [(r.posicao, r.instituicao_financeira) for r in reports.critical_top(risk).orderBy("posicao").collect()] == [
        (1, "B"), (2, "C"), (3, "A (conglomerado)")]
    evolution = spark.createDataFrame([(2024, 1, "A", 7, 9, 2), (2024, 2, "B", 1, 1, 1)],
                                      "ano int, trimestre int, instituicao_financeira string, total_procedentes bigint, "
                                      "total_reclamacoes bigint, qtd_tipos_irregularidade bigint")
    evolution = evolution.withColumn("total_procedentes_irregularidades", F.col("total_procedentes"))
    card = {r.instituicao_financeira: tuple(r)[-2:] for r in reports.scorecard(risk, evolution).collect()}
    assert card == {"A (conglomerado)": (7, 2), "B": (None, None), "C": (None, None), "D": (None, None), "E": (None, None)}


def test_macro_categories_and_sample(spark, odd):
    typed = spark.createDataFrame([(2024, 1, "A", "Cobrança no CARTÃO", 2, 3), (2024, 1, "B", "cartao", None, 4), (2024, 1, "B", "x", 1, 1)],
                                  "ano int, trimestre int, instituicao_financeira string, irregularidade string, qtd_procedentes long, qtd_total long")
    assert _rows(reports.macro_rollup(typed)) == [(2024, 1, "Cartões", 2, 2, 2, 2, 7), (2024, 1, "Investimentos e outros", 1, 1, 1, 1, 1)]
    sample = reports.sample_rows(spark, odd)
    real = set(_rows(silver.silver_bank_complaints(spark, odd).where("qtd_clientes_fgc IS NOT NULL").select(*sample.columns)))
    assert sample.count() == min(10, len(real)) and set(_rows(sample)) <= real


# --- entities, star schema, topics ----------------------------------------------


def test_yearly_totals_over_all_names(spark):
    clusters = spark.createDataFrame([("A", "A"), ("A (conglomerado)", "A"), ("B", "B")], "instituicao_financeira string, cluster_id string")
    complaints = spark.createDataFrame([("A", 2024, 5), ("A (conglomerado)", 2024, 6), ("B", None, None), (None, 2024, 9)],
                                       "instituicao_financeira string, ano int, qtd_reclamacoes long")
    scores = spark.createDataFrame([("A", 2024, Decimal("1")), ("A", 2024, Decimal("1.01")), ("A", 2024, None)],
                                   "instituicao_financeira string, ano int, nota_final decimal(10,6)")
    upheld = spark.createDataFrame([("B", 2025, 3), ("B", 2025, None)], "instituicao_financeira string, ano int, qtd_procedentes long")
    assert _rows(entities.yearly_totals(clusters, complaints, scores, upheld)) == [
        ("A", 2024, 2, 11, Decimal("1.01"), None), ("B", 2025, 1, None, None, 3), ("B", None, 1, None, None, None)]


def test_star_schema_gives_its_facts_back(spark, tmp_path):
    risk = spark.createDataFrame([(2024, 1, "A", "ALTO", 5, 50, Decimal("1"), Decimal("2")), (None, None, None, None, None, None, None, None)],
                                 "ano int, trimestre int, instituicao_financeira string, classificacao_risco string, qtd_reclamacoes long, "
                                 "qtd_total_clientes_ccs_scr long, indice decimal(10,2), nota_ouvidoria decimal(10,6)")
    consortia = spark.createDataFrame([(2024, 1, "A", 7, 70, None)], "ano int, semestre int, administradora string, "
                                      "qtd_total_reclamacoes long, qtd_clientes_consorciados long, indice decimal(10,2)")
    typed = spark.createDataFrame([(2024, 1, "A", "i", 1), (2024, 1, "A", "i", 2), (2024, 1, None, None, None)],
                                  "ano int, trimestre int, instituicao_financeira string, irregularidade string, qtd_procedentes long")
    star.write_star(spark, {star.SERVICE: star.service_facts(risk, consortia), star.IRREGULARITIES: star.irregularity_facts(typed)}, str(tmp_path))
    got = star.star_rows(spark, str(tmp_path)).cache()
    assert _rows(got.select("fato", "ano", "tipo_periodo", "nome_instituicao", "tipo_instituicao", "descricao_irregularidade",
                            "classificacao_risco", "qtd_total_reclamacoes", "qtd_clientes", "qtd_ocorrencias")) == sorted([
        ("atendimento", 2024, "T", "A", "Banco", None, "ALTO", 5, 50, None), ("atendimento", None, "T", None, "Banco", None, None, None, None, None),
        ("atendimento", 2024, "S", "A", "Consórcio", None, None, 7, 70, None),
        ("irregularidades", 2024, "T", "A", "Banco", "i", None, None, None, 3),
        ("irregularidades", 2024, "T", None, "Banco", None, None, None, None, None)], key=repr)
    assert read_table(spark, str(tmp_path), star.SERVICE).columns[:3] == ["qtd_total_reclamacoes", "qtd_clientes", "indice_reclamacoes"]
    assert got.where("id_tempo IS NULL OR id_instituicao IS NULL").isEmpty()
    for name, (number, columns) in star.DIMENSIONS.items():
        members = _rows(read_table(spark, str(tmp_path), name))
        assert len({m[0] for m in members}) == len({m[1:] for m in members}) == len(members)
    spark.createDataFrame([(99, 0, 0)], "id_tempo long, id_instituicao long, id_risco long").write.parquet(str(tmp_path / "lost" / f"{star.SERVICE}.parquet"))
    for name in star.DIMENSIONS:
        read_table(spark, str(tmp_path), name).write.parquet(str(tmp_path / "lost" / f"{name}.parquet"))
    with pytest.raises(star.MissingMemberError):
        star.check_members(spark, str(tmp_path / "lost"), star.SERVICE)


def test_types_with_the_same_telling_words_share_a_group(spark):
    themes = ["cartão fatura", "crédito consignado", "tarifa conta", "pix transferência", "seguro venda", "câmbio remessa",
              "cadastro dados", "consórcio lance", "poupança saque"]
    texts = [f"Irregularidade de {t} {e}" for t in themes for e in ("tardia", "indevida", "INDEVIDA!", "")]
    typed = spark.createDataFrame([(t, i) for i, t in enumerate(texts)] + [("", 1), (None, 1)], "irregularidade string, qtd_procedentes long")
    got = topics.group_types(typed).collect()
    again = topics.group_types(typed.repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again)) and len(got) == len(texts)
    group = {r.irregularidade: r.grupo for r in got}
    assert set(group.values()) == set(range(1, 9)) and len({(r.grupo, r.rotulo) for r in got}) == 8
    assert all(group[f"Irregularidade de {t} indevida"] == group[f"Irregularidade de {t} INDEVIDA!"] for t in themes)
    assert topics.group_types(typed.limit(0)).count() == 0


def test_topic_groups_do_not_follow_the_shuffle_partitions(spark, odd):
    typed, found = silver.silver_bank_irregularities(spark, odd), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("5", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(_rows(topics.group_types(typed)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
