"""Fetching the feeds on the executors.

A fetch is a manifest of requests (feed, year, period, period type, URL) and
a job that performs them.  Requests run inside ``mapInPandas`` on the
executors, one partition of the manifest per task, so the manifest's
partition count sets the concurrency.  Each request yields one row in the
layout of the response log (``api_responses``): status, error text, body
and request time -- failures are rows, never exceptions, so no period
silently vanishes.  The result is meant to be appended to the log once; the
loaders in :mod:`regrank.sources.api` read it from there.

The transport is a function ``get(url, timeout) -> (status, body)``, so
callers can plug in authentication, proxies or a test double.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str, float], tuple[int | None, bytes | None]]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("ano", T.IntegerType()), T.StructField("periodo", T.IntegerType()),
    T.StructField("tipo_periodo", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType()),
    T.StructField("body", T.BinaryType()), T.StructField("requested_at", T.TimestampType()),
])


def http_get(url: str, timeout: float) -> tuple[int | None, bytes | None]:
    """Plain HTTP GET: (status, body); HTTP errors keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()


def period_grid(spark: SparkSession, feed: str, first_year: int, last_year: int, periods: int,
                period_type: str, url_template: str) -> DataFrame:
    """Manifest of one request per (year, period) for ``feed``.

    ``url_template`` is formatted with ``ano``, ``periodo`` and ``tipo``.
    Built from one ``range`` (no cross join): row i is year first + i // periods.
    """
    n = (last_year - first_year + 1) * periods
    grid = spark.range(n).select(
        (F.lit(first_year) + (F.col("id") / periods).cast("int")).cast("int").alias("ano"),
        ((F.col("id") % periods) + 1).cast("int").alias("periodo"))
    return manifest_of(grid, feed, period_type, url_template)


def manifest_of(periods: DataFrame, feed: str, period_type: str | None, url_template: str) -> DataFrame:
    """Manifest rows for the (ano, periodo) pairs of ``periods`` (for example a period list).

    Without a ``period_type``, each row's own ``tipo_periodo`` counts, as in the
    ombudsman's list, which mixes quarters and half-years.
    """
    kind = F.col("tipo_periodo") if period_type is None else F.lit(period_type)
    url = F.format_string(url_template.replace("{ano}", "%1$s").replace("{periodo}", "%2$s")
                          .replace("{tipo}", "%3$s"), F.col("ano"), F.col("periodo"), kind)
    return periods.select(F.lit(feed).alias("feed"), F.col("ano").cast("int").alias("ano"),
                          F.col("periodo").cast("int").alias("periodo"), kind.alias("tipo_periodo"),
                          url.alias("url"))


def fetch(manifest: DataFrame, transport: Transport = http_get, timeout: float = 30.0,
          first_request_id: int | None = None, tries: int = 1) -> DataFrame:
    """Performs every request of the manifest on the executors, up to ``tries`` times until it succeeds.

    Each try is one log row.  ``request_id`` is ``first_request_id`` plus a
    unique id per try; by default it is a hash of the manifest row and of the
    run, plus the number of the try, so it differs between runs.
    Transport exceptions (timeouts, refused connections) become rows with a
    NULL status and the error text.  Every action on the returned frame
    sends the requests again, so write it once (see :func:`fetch_into_log`)
    and read the log afterwards; a retried task's output is discarded by
    Spark, so a lost executor does not duplicate log rows.
    """
    row = F.monotonically_increasing_id()
    request = (F.xxhash64(F.lit(uuid.uuid4().hex), row).bitwiseAND((1 << 62) - 1) if first_request_id is None
               else row * tries + F.lit(first_request_id))
    numbered = manifest.withColumn("request_id", request)

    def run(batches):
        for pdf in batches:
            for rec, n in ((rec, n) for rec in pdf.itertuples(index=False) for n in range(tries)):
                if n and status in (200, 204):
                    continue
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(rec.url, timeout)
                    error = None if status in (200, 204) else f"HTTP {status}"
                except Exception as exc:  # a failed request is recorded, not raised
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                row = {"request_id": rec.request_id + n, "feed": rec.feed, "ano": rec.ano,
                       "periodo": rec.periodo, "tipo_periodo": rec.tipo_periodo, "url": rec.url,
                       "status": status, "error": error, "body": body, "requested_at": at}
                # one response at a time, so that bodies don't pile up
                yield pd.DataFrame([row], columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return numbered.select("request_id", "feed", "ano", "periodo", "tipo_periodo", "url") \
        .mapInPandas(run, RESPONSE_SCHEMA)


def fetch_into_log(manifest: DataFrame, log_path: str, transport: Transport = http_get, timeout: float = 30.0,
                   first_request_id: int | None = None) -> str:
    """Fetches the manifest and appends the outcomes to the response log at ``log_path``, in one action."""
    fetch(manifest, transport, timeout, first_request_id).write.mode("append").parquet(log_path)
    return log_path
