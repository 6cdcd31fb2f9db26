"""Laws of the reconciliation, merge and document jobs on small made-up inputs and the sample tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from regrank.plans import raw
from regrank.plans.census import census
from regrank.sources import api, files
from regrank.sources.tables import read_table


def test_overlap_counts_add_up_and_ignore_existing_duplicates(spark):
    # made-up keys: one key loaded twice, NULL name on both sides, a trailing-space name
    file_rows = spark.createDataFrame(
        [("2020", "1º", "A"), ("2020", "1º", "A"), ("2020", "1", None), ("2020", "1º", "B "), ("2021", "2º", "C")],
        "ano string, trimestre string, instituicao_financeira string")
    existing = spark.createDataFrame([(2020, 1, "A"), (2020, 1, "A"), (2020, 1, None), (2020, 1, "B")],
                                     "ano_extracao int, periodo_extracao int, instituicao_financeira string")
    key = raw._file_key("ano", "trimestre", "instituicao_financeira")
    out = raw.overlap_counts(file_rows, existing, key, raw._bank_existing_key()).first()
    assert (out.total, out.redundantes, out.complementares) == (5, 3, 2)


def test_append_complement_is_idempotent(spark, sf001):
    existing = read_table(spark, sf001, "bank_complaint_extracts")
    rows = files.bank_complaint_file_rows(read_table(spark, sf001, "landed_files"))
    once = raw.append_complement_of(existing, rows, "2026-05-01T00:00:00.000000")
    twice = raw.append_complement_of(once, rows, "2026-05-02T00:00:00.000000")
    assert once.count() == twice.count()
    new = once.count() - existing.count()
    assert new == raw.new_keys_by_period(spark, sf001).agg(F.sum("novos")).first()[0]


def test_fetch_diagnostics_on_made_up_log(spark):
    # made-up fetch log: a page rerun, a failure, an empty 204 and a timeout
    body = "Ano;Trimestre;Instituição financeira\r\n2017;1º;A\r\n2017;1º;B\r\n".encode("latin-1")
    log = spark.createDataFrame([
        (1, "reclamacoes_bancos", 2017, 1, "T", 500, "HTTP 500", None),
        (2, "reclamacoes_bancos", 2017, 1, "T", 200, None, body),
        (3, "reclamacoes_bancos", 2017, 1, "T", 200, None, body),
        (4, "reclamacoes_bancos", 2017, 2, "T", 204, None, b""),
        (5, "reclamacoes_bancos", 2017, 3, "T", None, "timeout", None),
    ], "request_id long, feed string, ano int, periodo int, tipo_periodo string, status int, error string, body binary") \
        .withColumn("requested_at", F.timestamp_seconds(F.col("request_id"))).withColumn("url", F.lit("u"))
    s = api.extraction_summary_of(log).first()
    assert (s.feed, s.periodos_com_dados, s.periodos_sem_dados, s.total_registros) == ("reclamacoes_bancos", 1, 2, 4)
    failed = sorted(r.request_id for r in api.failed_requests_of(log).collect())
    assert failed == [1, 5]
    manifest = {(r.ano, r.periodo): (r.attempts, r.last_status) for r in api.refetch_manifest_of(log, (2017, 2017)).collect()
                if r.feed == "reclamacoes_bancos"}
    assert manifest == {(2017, 3): (1, None), (2017, 4): (0, None)}
    rows = api.bank_complaint_rows(log)
    assert rows.count() == 4 and rows.where(F.col("instituicao_financeira") == "A").count() == 2


def test_census_reports_missing_tables(spark, sf001):
    got = {r.tabela: (r.registros, r.erro is None) for r in census(spark, sf001, ["api_responses", "nope"]).collect()}
    assert got["api_responses"] == (85, True) and got["nope"][0] is None and not got["nope"][1]


def test_ingestion_log_lists_every_csv_once(spark, odd):
    listing = read_table(spark, odd, "landed_files")
    log = raw.files.ingestion_log_of(files.classify(listing), "t")
    paths = [r.path for r in log.collect()]
    assert len(paths) == len(set(paths)) == listing.where(F.col("path").endswith(".csv")).count()
    statuses = Counter(r.status for r in log.collect())
    assert statuses["erro"] >= 1


def test_consortium_clusters_match_union_find(spark, odd):
    from regrank.plans.entities import consortium_name_clusters
    from tests.test_operators import _union_find
    pairs = []
    for t in ("consortium_complaint_extracts", "consortium_irregularity_rows"):
        for r in read_table(spark, odd, t).select("administradora_de_consorcio", "cnpj_ac").distinct().collect():
            if r[0] is None:
                continue
            name = r[0].strip(" ")
            norm = " ".join(x for x in name.replace(" (conglomerado)", "").lower().split(" ") if x != "")
            pairs.append((name, "nome:" + norm))
            tax = (r[1] or "").strip(" ")
            if tax:
                pairs.append((name, "cnpj:" + tax))
    want = _union_find(pairs)
    got = {r.administradora: r.cluster_id for r in consortium_name_clusters(spark, odd).collect()}
    assert got == want


def test_fetch_records_every_request_and_feeds_the_loader(spark):
    from regrank.sources.fetch import fetch, period_grid

    # made-up feed: one good CSV period, one empty period, one server error and one timeout
    good = "Ano;Trimestre;Instituição financeira\r\n2017;1º;A\r\n".encode("latin-1")

    def transport(url, timeout):
        if "periodo=1" in url and "ano=2017" in url:
            return 200, good
        if "periodo=2" in url:
            return 204, b""
        if "periodo=3" in url:
            return 500, b"erro"
        raise TimeoutError("timed out")

    grid = period_grid(spark, "reclamacoes_bancos", 2017, 2018, 4, "T",
                       "https://feed.invalid/r?ano={ano}&periodo={periodo}&tipo={tipo}")
    log = fetch(grid.repartition(3), transport).cache()
    assert log.count() == 8 and log.select("request_id").distinct().count() == 8
    statuses = {(r.ano, r.periodo): r.status for r in log.collect()}
    assert statuses[(2017, 1)] == 200 and statuses[(2018, 1)] is None and statuses[(2017, 3)] == 500
    assert api.failed_requests_of(log).count() == 5  # 2017 Q3-Q4 and 2018 Q1, Q3, Q4
    rows = api.bank_complaint_rows(log).collect()
    assert [(r.ano, r.trimestre, r.instituicao_financeira, r.ano_extracao) for r in rows] == [("2017", "1º", "A", 2017)]


def test_full_rebuild_matches_direct_computation(spark, sf001, tmp_path):
    from regrank.plans import gold, refresh, silver
    from regrank.sources import api as api_mod
    out = str(tmp_path / "rebuilt")
    counts = {r.tabela: r.registros for r in refresh.rebuild(spark, sf001, out, "2026-05-01T00:00:00.000000").collect()}
    assert all(v is not None for v in counts.values()) and len(counts) >= 30
    responses = read_table(spark, sf001, "api_responses")
    direct = gold.rank_complaints(silver.bank_complaints_typed(api_mod.bank_complaint_rows(responses)))
    stored = read_table(spark, out, "complaint_ranking").select(*direct.columns)
    assert Counter(map(repr, map(tuple, stored.collect()))) == Counter(map(repr, map(tuple, direct.collect())))
    listing = read_table(spark, sf001, "landed_files")
    typed = silver.bank_irregularities_typed(files.bank_irregularity_load(listing, "2026-05-01T00:00:00.000000"))
    ranked = gold.rank_bank_irregularities(typed)
    stored = read_table(spark, out, "bank_irregularity_ranking").select(*ranked.columns)
    assert Counter(map(repr, map(tuple, stored.collect()))) == Counter(map(repr, map(tuple, ranked.collect())))


def test_raw_load_refuses_to_replace_after_failed_requests(spark, sf001, tmp_path):
    import pytest
    from regrank.plans.raw_guard import FailedFetchError, write_bank_complaints_from_log
    responses = read_table(spark, sf001, "api_responses")
    out = str(tmp_path / "raw")
    write_bank_complaints_from_log(spark, responses, out)  # a new table may be written
    with pytest.raises(FailedFetchError):
        write_bank_complaints_from_log(spark, responses, out)
    write_bank_complaints_from_log(spark, responses, out, force=True)
    assert read_table(spark, out, "bank_complaint_extracts").count() == api.bank_complaint_rows(responses).count()


def test_append_complement_writes_to_a_new_location(spark, sf001, tmp_path):
    import pytest
    with pytest.raises(ValueError):
        raw.write_append_complement(spark, sf001, sf001)
    out = str(tmp_path / "appended")
    raw.write_append_complement(spark, sf001, out, "2026-05-01T00:00:00.000000")
    again = raw.append_complement_of(read_table(spark, out, "bank_complaint_extracts"),
                                     files.bank_complaint_file_rows(read_table(spark, sf001, "landed_files")), "x")
    assert again.count() == read_table(spark, out, "bank_complaint_extracts").count()


def test_fetch_into_log_appends_once(spark, tmp_path):
    from regrank.sources.fetch import fetch_into_log, manifest_of
    calls = []

    def transport(url, timeout):
        calls.append(url)
        return 204, b""
    periods = spark.createDataFrame([(2020, 1), (2020, 2)], "ano int, periodo int")
    log = str(tmp_path / "log")
    fetch_into_log(manifest_of(periods, "consorcios", "S", "https://feed.invalid/c?ano={ano}&p={periodo}&t={tipo}"),
                   log, transport)
    rows = spark.read.parquet(log).collect()
    assert sorted((r.ano, r.periodo, r.status, r.url) for r in rows) == [
        (2020, 1, 204, "https://feed.invalid/c?ano=2020&p=1&t=S"), (2020, 2, 204, "https://feed.invalid/c?ano=2020&p=2&t=S")]


def test_rebuild_can_publish_layers(spark, sf0001, tmp_path):
    from regrank.plans import refresh
    counts = {r.tabela: r.registros for r in
              refresh.rebuild(spark, sf0001, str(tmp_path / "pub"), "2026-05-01T00:00:00", publish=True).collect()}
    assert spark.table("bronze.bank_complaint_extracts").count() == counts["bank_complaint_extracts"]
    assert spark.table("silver.silver_bank_irregularities").count() == counts["silver_bank_irregularities"]
    assert spark.table("gold.complaint_ranking").count() == counts["complaint_ranking"]
