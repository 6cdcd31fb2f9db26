"""The fetch run: restarts, retries and replayed answers."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from regrank.plans import fetch_run
from regrank.plans.raw import refetch_manifest
from regrank.sources import api, fetch
from regrank.sources.tables import read_table

URLS = {f: f"https://feed.invalid/{f}?{{ano}}-{{tipo}}{{periodo}}" for f in (*fetch_run.DISCOVERY_FEEDS, *api.DATA_FEEDS)}


def made_up_service(broken: str):
    """Two discovery answers and one line per period; the period ``broken`` times out."""
    periods = json.dumps({"value": [{"Ano": 2019, "Periodo": 1, "TipoPeriodo": "S"}]}).encode()
    catalogue = json.dumps({"anos": []}).encode()

    def transport(url, timeout):
        if api.OMBUDSMAN_PERIODS_FEED in url:
            return 200, periods
        if api.CATALOG_FEED in url:
            return 200, catalogue
        if broken and url.endswith(broken):
            raise TimeoutError("timed out")
        return 200, b"Ano\n2024"
    return partial(fetch.fetch, transport=transport, tries=2)


def test_a_restart_requests_only_what_is_open(spark, tmp_path):
    log_path = str(tmp_path / "log")
    log = fetch_run.run_fetch(spark, made_up_service("2024-T3"), log_path, URLS, (2024, 2024))
    first = {(r.feed, r.ano, r.periodo, r.tentativa): (r.status, r.concluido) for r in
             fetch_run.requests_made(log, (2024, 2024)).collect()}
    bank = {(api.BANK_FEED, 2024, q, 1): (200, True) for q in (1, 2, 4)}
    assert first == bank | {(api.BANK_FEED, 2024, 3, n): (None, False) for n in (1, 2)} | {
        (api.OMBUDSMAN_FEED, 2019, 1, 1): (200, True)}

    log = fetch_run.run_fetch(spark, made_up_service(""), log_path, URLS, (2024, 2024))
    second = {(r.feed, r.ano, r.periodo, r.tentativa): (r.status, r.concluido) for r in
              fetch_run.requests_made(log, (2024, 2024)).collect()}
    assert second == first | {(api.BANK_FEED, 2024, 3, 1): (None, True), (api.BANK_FEED, 2024, 3, 2): (None, True),
                              (api.BANK_FEED, 2024, 3, 3): (200, True)}
    assert log.count() == log.select("request_id").distinct().count() == 11


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_replayed_answers_match_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    responses = read_table(spark, root, "api_responses")
    expected = {tuple(r) for r in api.expected_periods(responses).collect()}
    records = {r.request_id: r.registros for r in api.records_per_response(responses).collect()}
    answers = defaultdict(list)
    for r in responses.select(*fetch_run.PERIOD, "requested_at", "request_id", "status", "error",
                              F.octet_length("body").alias("size")).collect():
        if tuple(r[:4]) in expected:
            answers[tuple(r[:4])].append(r)
    want = set()
    for period in expected:
        held = sorted(answers[period], key=lambda r: (r.requested_at, r.request_id))
        done = any(r.status in (200, 204) for r in held)
        want |= {(*period, n, r.status, r.error, r.size or 0, records[r.request_id], done) for n, r in enumerate(held, 1)}
        if not held:
            want.add((*period, 1, None, None, 0, 0, False))
    rows = [tuple(r) for r in fetch_run.period_fetch_run(spark, root).collect()]
    assert len(rows) == len(want) and set(rows) == want
    still_open = {tuple(r[:4]) for r in refetch_manifest(spark, root).collect()}
    assert {r[:4] for r in rows if not r[-1]} == still_open
