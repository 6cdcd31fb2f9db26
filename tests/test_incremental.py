"""Tables kept up to date from new input only must equal a full rebuild."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regrank.plans import incremental, refresh
from regrank.sources.tables import read_table, table_path
from tests.conftest import rows_of_spark

STAMP = "2026-03-01T00:00:00.000000"


@pytest.fixture(scope="module")
def rebuilt(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("rebuilt"))
    refresh.rebuild(spark, sf001, out, STAMP)
    return out


def _rows(spark, root, name, columns):
    return rows_of_spark(read_table(spark, root, name).select(*columns))


def _files(root):
    """Data files of every table by their path."""
    return {str(p) for p in Path(root).rglob("*.parquet") if p.is_file()}


def test_a_cut_run_ends_in_the_full_rebuild(spark, sf001, rebuilt, tmp_path):
    share = 0.35
    responses, listing = read_table(spark, sf001, "api_responses"), read_table(spark, sf001, "landed_files")
    asked = responses.select(F.unix_micros("requested_at").alias("t")).approxQuantile("t", [share], 0.0)[0]
    landed = listing.select(F.unix_micros("modification_time").alias("t")).approxQuantile("t", [share], 0.0)[0]
    out = str(tmp_path / "tables")
    first = incremental.refresh_changed(spark, responses.where(F.unix_micros("requested_at") <= asked),
                                        listing.where(F.unix_micros("modification_time") <= landed), out, STAMP).collect()
    report = {r.tabela: r for r in incremental.refresh_changed(spark, responses, listing, out, STAMP).collect()}
    assert len(report) == 21 and [r.linhas_depois for r in first] == [r.linhas_antes for r in report.values()]
    for name, r in report.items():
        columns = [c for c in read_table(spark, rebuilt, name).columns if c != "data_carga"]
        assert _rows(spark, out, name, columns) == _rows(spark, rebuilt, name, columns), name
        assert r.linhas_antes + r.entraram - r.sairam == r.linhas_depois
    files = _files(out)
    again = incremental.refresh_changed(spark, responses, listing, out).collect()
    assert all((r.entraram, r.sairam) == (0, 0) and r.linhas_antes == r.linhas_depois for r in again)
    assert _files(out) == files


def _log(spark, rows):
    return spark.createDataFrame(rows, "request_id long, feed string, ano int, periodo int, tipo_periodo string, status int, "
                                       "error string, body binary, requested_at long").withColumn(
        "requested_at", F.timestamp_seconds("requested_at"))


def test_only_periods_with_new_rows_are_written(spark, tmp_path):
    # made-up fetch log: two quarters, then a correction of the first; a consortium half-year offered only later
    head = "Ano;Trimestre;Instituição financeira;Quantidade total de reclamações\r\n"
    early = [(1, "reclamacoes_bancos", 2020, 1, "T", 200, None, f"{head}2020;1º;A;5\r\n2020;1º;B;7\r\n".encode("latin-1"), 10),
             (2, "reclamacoes_bancos", 2020, 2, "T", 200, None, f"{head}2020;2º;A;9\r\n".encode("latin-1"), 11),
             (3, "consorcios", 2020, 1, "S", 200, None, "Ano;Semestre;Administradora de consórcio\r\n2020;1º;C\r\n".encode("latin-1"), 12)]
    offer = ('{"anos":[{"ano":"2020","periodicidades":[{"periodicidade":"Semestral","periodos":'
             '[{"periodo":"1","tipos":[{"tipo":"Consorcios"}]}]}]}]}')
    late = [(4, "reclamacoes_bancos", 2020, 1, "T", 200, None, f"{head}2020;1º;A;8\r\n".encode("latin-1"), 20),
            (5, "catalogo_periodos", None, None, None, 200, None, offer.encode(), 21)]
    none = spark.createDataFrame([], "path string, file_name string, length long, modification_time timestamp, content binary")
    out = str(tmp_path / "tables")
    incremental.refresh_changed(spark, _log(spark, early), none, out)
    before = _files(table_path(out, "complaint_ranking"))
    report = {r.tabela: (r.linhas_antes, r.linhas_depois, r.entraram, r.sairam)
              for r in incremental.refresh_changed(spark, _log(spark, early + late), none, out).collect()}
    assert report["silver_bank_complaints"] == (3, 3, 1, 1)
    assert report["silver_consortium_complaints"] == (0, 1, 1, 0)
    assert report["complaint_ranking"] == (3, 3, 2, 2)  # A overtakes B, so both rows change
    assert report["silver_bank_irregularities"] == (0, 0, 0, 0)
    kept = before & _files(table_path(out, "complaint_ranking"))
    assert kept == {f for f in before if "trimestre=2" in f} and kept


def test_a_run_that_broke_off_is_repeated(spark, tmp_path, monkeypatch):
    # made-up fetch log with a row that has no quarter
    body = "Ano;Trimestre;Instituição financeira\r\n2020;1º;A\r\n2020;;B\r\n".encode("latin-1")
    log = _log(spark, [(1, "reclamacoes_bancos", 2020, 1, "T", 200, None, body, 10)])
    none = spark.createDataFrame([], "path string, file_name string, length long, modification_time timestamp, content binary")
    out = str(tmp_path / "tables")

    def broken(*_):
        raise OSError("lost")
    with monkeypatch.context() as m:
        m.setattr(incremental, "analytic_tables", broken)
        with pytest.raises(OSError):
            incremental.refresh_changed(spark, log, none, out)
    report = {r.tabela: r for r in incremental.refresh_changed(spark, log, none, out).collect()}
    assert report["silver_bank_complaints"].linhas_depois == 2 and report["silver_bank_complaints"].entraram == 0
    assert report["complaint_ranking"].entraram == 2
