"""The fetch run: discover the published periods, request each one, log every answer.

The remote side is a *service*: a function from a manifest of requests (feed,
ano, periodo, tipo_periodo, url) to the log rows of all their answers, retries
and pages included.  :func:`regrank.sources.fetch.fetch` is one over HTTP, and
:func:`replay` one over answers recorded earlier.

The response log is the run's only state.  A restart reads it, leaves out the
periods that it shows as concluded, and requests the rest.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regrank.operators.ranking import number_rows
from regrank.session import work_folder
from regrank.sources import api
from regrank.sources.fetch import RESPONSE_SCHEMA, manifest_of
from regrank.sources.tables import read_table

Service = Callable[[DataFrame], DataFrame]

PERIOD = ["feed", "ano", "periodo", "tipo_periodo"]
DISCOVERY_FEEDS = (api.OMBUDSMAN_PERIODS_FEED, api.CATALOG_FEED)


def replay(recorded: DataFrame) -> Service:
    """A service that gives every request all answers recorded for its period.

    A request without any gets one answer with neither status nor error.  Each
    call moves the recorded ids by a random number, so that ids stay unique in
    a log of several runs and keep their order.
    """
    def answer(manifest: DataFrame) -> DataFrame:
        shift = secrets.randbits(61)
        asked = manifest.select(*[F.col(c).alias(f"__{c}") for c in PERIOD], F.col("url").alias("__url"))
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PERIOD]
        given = {c: F.col(f"__{c}") for c in [*PERIOD, "url"]} | {
            "request_id": F.coalesce("request_id", F.xxhash64(*[f"__{c}" for c in PERIOD]).bitwiseAND((1 << 61) - 1)) + shift,
            "requested_at": F.coalesce(F.col("requested_at").cast("timestamp"), F.current_timestamp())}
        return asked.join(recorded, same, "left").select(
            *[given.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA])
    return answer


def read_responses(spark: SparkSession, log_path: str) -> DataFrame:
    """The response log at ``log_path``; empty if there is none yet."""
    try:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(log_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESPONSE_SCHEMA)


def run_fetch(spark: SparkSession, service: Service, log_path: str, urls: Mapping[str, str],
              bank_years: tuple[int, int] = (2017, 2026)) -> DataFrame:
    """Requests all periods that the log does not show as concluded, and returns the log.

    ``urls`` has a template per feed, as for :func:`manifest_of`.  The discovery
    calls come first, each time, because new periods may have been published;
    their answers decide which periods of the other feeds are expected.  The
    answers of each step are appended in one write, so an interrupted run
    leaves whole steps.  Raw tables are replaced from the log by
    :mod:`regrank.plans.raw_guard`, which refuses while a period is not concluded.
    """
    def ask(manifest: DataFrame) -> None:
        service(manifest).write.mode("append").parquet(log_path)

    ask(spark.createDataFrame([(f, None, None, None, urls[f]) for f in DISCOVERY_FEEDS],
                              "feed string, ano int, periodo int, tipo_periodo string, url string"))
    # one manifest for all feeds; it must not change while the log grows
    open_periods = api.refetch_manifest_of(read_responses(spark, log_path), bank_years).checkpoint()
    manifests = [manifest_of(open_periods.where(F.col("feed") == f), f, None, urls[f]) for f in api.DATA_FEEDS]
    ask(manifests[0].unionByName(manifests[1]).unionByName(manifests[2]))
    return read_responses(spark, log_path)


def requests_made(log: DataFrame, bank_years: tuple[int, int] = (2017, 2026)) -> DataFrame:
    """Every request for an expected period: its number within the period, outcome, size and records.

    ``concluido`` tells, on all rows of a period, whether any of its answers
    has status 200 or 204.
    """
    expected = api.expected_periods(log, bank_years)
    answers = log.join(expected, PERIOD, "left_semi").select(
        *PERIOD, "requested_at", "request_id", "status", "error",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("tamanho"), api.record_count().alias("registros"))
    numbered = number_rows(answers, PERIOD, [F.col("requested_at"), F.col("request_id"), F.col("status"), F.col("error"),
                                             F.col("tamanho"), F.col("registros")], "tentativa")
    concluded = numbered.groupBy(*PERIOD).agg(
        F.coalesce(F.max(F.col("status").isin(200, 204)), F.lit(False)).alias("concluido"))
    return numbered.join(concluded, PERIOD).select(
        *PERIOD, "tentativa", "status", "error", "tamanho", "registros", "concluido")


def period_fetch_run(spark: SparkSession, root: str) -> DataFrame:
    """The requests of a run against the recorded answers in ``api_responses``, into a log of its own."""
    urls = {feed: f"recorded:{feed}/{{ano}}/{{tipo}}{{periodo}}" for feed in (*DISCOVERY_FEEDS, *api.DATA_FEEDS)}
    log = run_fetch(spark, replay(read_table(spark, root, "api_responses")), work_folder(spark, "fetch-log"), urls)
    return requests_made(log)
