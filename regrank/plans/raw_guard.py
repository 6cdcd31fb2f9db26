"""Replacing the raw API tables only after complete fetches.

A feed's table is built anew from all its responses, so a period that was never
fetched would vanish with the old table.  Periods are compared with those that
should exist: the banks' fixed quarters, and what the discovery calls published.
If no discovery answer names a period of the feed, nobody knows what is missing,
and the table stays.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.plans.sinks import table_exists, write_table
from regrank.session import work_folder
from regrank.sources import api
from regrank.sources.tables import read_table, table_path

TABLES = {api.BANK_FEED: "bank_complaint_extracts", api.OMBUDSMAN_FEED: "ombudsman_records",
          api.CONSORTIUM_FEED: "consortium_complaint_extracts"}
BANK_YEARS = (2017, 2026)


class FailedFetchError(RuntimeError):
    """A raw table would be replaced although some of its periods are missing."""


@dataclass
class FeedState:
    """How complete the log is for one feed."""

    expected: int
    open: int
    discovered: bool

    @property
    def complete(self) -> bool:
        return self.discovered and not self.open


def feed_states(responses: DataFrame, bank_years: tuple[int, int] = BANK_YEARS) -> dict[str, FeedState]:
    """The state of every data feed, also of one without any request."""
    expected, missing = ({r.feed: r["count"] for r in df.groupBy("feed").count().collect()} for df in
                         (api.expected_periods(responses, bank_years), api.refetch_manifest_of(responses, bank_years)))
    discovered = {api.BANK_FEED: True, api.OMBUDSMAN_FEED: not api.ombudsman_periods(responses).isEmpty(),
                  api.CONSORTIUM_FEED: not api.consortium_periods(responses).isEmpty()}
    return {f: FeedState(expected.get(f, 0), missing.get(f, 0), discovered[f]) for f in api.DATA_FEEDS}


def refuse_unfetched(spark: SparkSession, responses: DataFrame, feed: str, root: str, table: str,
                     force: bool = False, bank_years: tuple[int, int] = BANK_YEARS) -> None:
    """Raises if ``table`` exists and the log lacks periods of its feed, or doesn't tell which there are."""
    if force or not table_exists(spark, root, table):
        return
    state = feed_states(responses, bank_years)[feed]
    if not state.complete:
        missing = f"{state.open} of {state.expected} periods" if state.discovered else "the list of periods"
        raise FailedFetchError(f"{missing} of {feed} could not be fetched; pass force=True to replace {table}")


def feed_rows(responses: DataFrame, feed: str) -> DataFrame:
    """The raw table that the log gives for a feed."""
    if feed == api.BANK_FEED:
        return api.bank_complaint_rows(responses, every_column=True)
    if feed == api.OMBUDSMAN_FEED:
        return api.ombudsman_rows(responses)
    return api.consortium_complaint_rows(responses, api.consortium_periods(responses), every_column=True)


def write_bank_complaints_from_log(spark: SparkSession, responses: DataFrame, root: str, force: bool = False) -> str:
    """Writes the raw bank complaint table from the fetch log, with the columns of every layout."""
    table = TABLES[api.BANK_FEED]
    refuse_unfetched(spark, responses, api.BANK_FEED, root, table, force)
    return write_table(feed_rows(responses, api.BANK_FEED), root, table)


def swap_table(df: DataFrame, root: str, name: str) -> str:
    """Puts ``df`` in the place of table ``name`` once it is written completely.

    Returns the folder to which the old files were moved; removing it is left to
    the caller.  A write that fails leaves the table as it was.  On an object
    store a rename is a copy, and readers may meet a moment without the table.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    path = table_path(root, name)
    staged, old = f"{path}.new-{mark}", f"{path}.old-{mark}"
    df.write.parquet(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = {p: hadoop.Path(p) for p in (path, staged, old)}
    files = place[path].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_one = files.exists(place[path])
    if had_one and not files.rename(place[path], place[old]):
        raise OSError(f"could not move {path} aside")
    if not files.rename(place[staged], place[path]):
        if had_one:
            files.rename(place[old], place[path])
        raise OSError(f"could not move {staged} to {path}")
    return old


def refresh_raw_tables(spark: SparkSession, responses: DataFrame, root: str, force: bool = False,
                       bank_years: tuple[int, int] = BANK_YEARS) -> DataFrame:
    """Replaces each raw API table under ``root`` that the log can replace whole, and reports on all three.

    ``force`` also replaces tables with open periods or without discovery, but
    no table is ever replaced by an empty one.  A refused feed doesn't stop the others.
    """
    states, report = feed_states(responses, bank_years), []
    for feed, table in TABLES.items():
        state, rows = states[feed], feed_rows(responses, feed)
        before = read_table(spark, root, table).count() if table_exists(spark, root, table) else 0
        new = rows.count()
        replaced = new > 0 and (state.complete or force)
        if replaced:
            swap_table(rows, root, table)
        after = read_table(spark, root, table).count() if replaced else before
        report.append((feed, state.expected, state.open, state.discovered, before, new, replaced, after))
    return spark.createDataFrame(report, "feed string, esperados long, abertos long, descoberta boolean, linhas_antes long, "
                                         "linhas_novas long, substituida boolean, linhas_depois long")


def guarded_raw_refresh(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Refreshes a copy of the three raw API tables from the fetch log and reports what was replaced."""
    copy = work_folder(spark, "raw-refresh")
    for table in TABLES.values():
        write_table(read_table(spark, root, table), copy, table)
    return refresh_raw_tables(spark, read_table(spark, root, "api_responses"), copy, force)
