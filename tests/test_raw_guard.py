"""Raw API tables are replaced only by complete ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from regrank.plans import raw_guard
from regrank.sources import api, fetch
from regrank.sources.tables import read_table

YEARS = (2024, 2024)
PERIODS = json.dumps({"value": [{"Ano": 2019, "Periodo": 1, "TipoPeriodo": "S"}]})
CATALOGUE = json.dumps({"anos": [{"ano": "2023", "periodicidades": [{"periodicidade": "Semestral", "periodos": [
    {"periodo": "1", "tipos": [{"tipo": "Consorcios"}]}]}]}]})


def _log(spark, failing=(), bodies=True):
    """A made-up log with all answers of three small feeds, some of which fail."""
    asked = [(api.OMBUDSMAN_PERIODS_FEED, None, None, None, PERIODS), (api.CATALOG_FEED, None, None, None, CATALOGUE),
             (api.OMBUDSMAN_FEED, 2019, 1, "S", json.dumps({"value": [{"Ano": 2019, "Periodo": 1}]})),
             (api.CONSORTIUM_FEED, 2023, 1, "S", "Ano;Semestre\n2023;1\n2023;1"),
             *[(api.BANK_FEED, 2024, q, "T", f"Ano;Trimestre\n2024;{q}") for q in (1, 2, 3, 4)]]
    rows = [(i, f, y, p, t, "u", 503 if f in failing else 200, None, bytearray((b if bodies else "").encode()), dt.datetime(2026, 1, 1))
            for i, (f, y, p, t, b) in enumerate(asked)]
    return spark.createDataFrame(rows, fetch.RESPONSE_SCHEMA)


def _tables(spark, root):
    for table in raw_guard.TABLES.values():
        spark.range(7).write.parquet(f"{root}/{table}.parquet")


def _report(df):
    return {r.feed: (r.esperados, r.abertos, r.descoberta, r.linhas_antes, r.linhas_novas, r.substituida, r.linhas_depois)
            for r in df.collect()}


def test_complete_feeds_are_replaced(spark, tmp_path):
    _tables(spark, tmp_path)
    assert _report(raw_guard.refresh_raw_tables(spark, _log(spark), str(tmp_path), bank_years=YEARS)) == {
        api.BANK_FEED: (4, 0, True, 7, 4, True, 4), api.OMBUDSMAN_FEED: (1, 0, True, 7, 1, True, 1),
        api.CONSORTIUM_FEED: (1, 0, True, 7, 2, True, 2)}
    assert [r.ano for r in read_table(spark, str(tmp_path), "consortium_complaint_extracts").collect()] == ["2023"] * 2


@pytest.mark.parametrize("feed, lost", [(api.OMBUDSMAN_FEED, api.OMBUDSMAN_PERIODS_FEED), (api.CONSORTIUM_FEED, api.CATALOG_FEED),
                                        (api.BANK_FEED, api.BANK_FEED)])
def test_a_failed_discovery_or_fetch_keeps_the_table(spark, tmp_path, feed, lost):
    _tables(spark, tmp_path)
    log = _log(spark, failing=(lost,))
    table = raw_guard.TABLES[feed]
    with pytest.raises(raw_guard.FailedFetchError):
        raw_guard.refuse_unfetched(spark, log, feed, str(tmp_path), table, bank_years=YEARS)
    raw_guard.refuse_unfetched(spark, log, feed, str(tmp_path), table, force=True, bank_years=YEARS)
    report = _report(raw_guard.refresh_raw_tables(spark, log, str(tmp_path), bank_years=YEARS))
    assert report[feed][3:] == (7, report[feed][4], False, 7)
    assert sum(r[5] for r in report.values()) == 2  # the other feeds go on
    assert read_table(spark, str(tmp_path), table).columns == ["id"]


def test_force_replaces_all_but_by_nothing(spark, tmp_path):
    _tables(spark, tmp_path)
    log = _log(spark, failing=(api.OMBUDSMAN_PERIODS_FEED,))
    assert _report(raw_guard.refresh_raw_tables(spark, log, str(tmp_path), True, YEARS))[api.OMBUDSMAN_FEED][5:] == (True, 1)
    report = _report(raw_guard.refresh_raw_tables(spark, _log(spark, bodies=False), str(tmp_path), True, YEARS))
    assert [r[4:] for r in report.values()] == [(0, False, 4), (0, False, 1), (0, False, 2)]


def test_a_failed_write_leaves_the_table_whole(spark, tmp_path):
    _tables(spark, tmp_path)
    broken = spark.range(3).selectExpr("raise_error('made up to fail') AS id")
    with pytest.raises(Exception, match="made up to fail"):
        raw_guard.swap_table(broken, str(tmp_path), "ombudsman_records")
    assert read_table(spark, str(tmp_path), "ombudsman_records").count() == 7


def test_refresh_of_the_sample_tables(spark, sf0001):
    before = {t: read_table(spark, sf0001, t).count() for t in raw_guard.TABLES.values()}
    for feed, r in _report(raw_guard.guarded_raw_refresh(spark, sf0001)).items():
        assert r[3] == before[raw_guard.TABLES[feed]] and r[5] == (r[2] and r[1] == 0 and r[4] > 0)
        assert r[6] == (r[4] if r[5] else r[3])
