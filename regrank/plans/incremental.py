"""Bringing all typed and analytic tables up to date from new responses and files.

A run looks up which responses and files no earlier run has taken in, reads
only those, and finds the periods that their rows belong to.  Business keys hold
their period, so a new row can only replace rows of its own period: these are
merged and written anew, and so are the same periods (or years) of the analytic
tables built from them.  All other periods keep their files.

Under one folder lie the tables by name, stored by year and period; for each
typed table the raw rows that it rests on (``latest_...``), one per key; and
``processed_inputs``, the list of what was taken in.  The list grows last, and
taking something in twice changes nothing, so a run that broke off is simply
started again.  One run at a time.

A file counts as new if its path or modification time is.  Rows that only an
older version of a file had stay until a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.functions import first_char_int, first_digit_run, trimmed
from regrank.plans import raw, silver
from regrank.plans.refresh import analytic_tables
from regrank.plans.sinks import table_exists
from regrank.plans.upsert import stored_rows
from regrank.session import ensure_checkpoint_dir, work_folder
from regrank.sources import api, files
from regrank.sources.tables import read_table, table_path

PROCESSED = "processed_inputs"
PROCESSED_SCHEMA = "origem string, chave string, momento timestamp"
PERIOD = "lote"
LOAD_TIMES = ("data_carga",)
# Tables that do not need each other are brought up to date side by side.
TABLES_AT_ONCE = 4


@dataclass(frozen=True)
class TypedTable:
    """How new input becomes rows of a typed table.

    ``load`` makes raw rows of new responses or files, ``latest`` keeps one per
    key, ``build`` types them.  ``raw_period`` finds a raw row's period, which
    is that of the typed row in the columns ``period``.
    """

    period: tuple[str, ...]
    raw_period: tuple[Column, ...]
    load: Callable[[Inputs], DataFrame]
    latest: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Inputs:
    """Responses and files that are new to this run, and the periods published for consortia so far."""

    responses: DataFrame
    files: DataFrame
    consortium_periods: DataFrame
    load_time: str


def typed_tables() -> dict[str, TypedTable]:
    """The typed tables by name."""
    year = trimmed("ano").cast("int")

    def of_files(table: str, period: str, load: Callable[[DataFrame, str], DataFrame],
                 build: Callable[[DataFrame], DataFrame]) -> TypedTable:
        # as in the load itself, file names decide between files, not load times
        return TypedTable(("ano", period), (year, first_digit_run(period, "int")), lambda new: load(new.files, new.load_time),
                          lambda rows: files.keep_one_per_key(rows, silver.file_key(rows, table)), build)

    def catalog(listing: DataFrame, load_time: str) -> DataFrame:
        return files.load_dataset(listing, files.CATALOG, (*files.CATALOG_COLUMNS, "semestre"), "trimestre", "trimestre_num",
                                  ["ano", "trimestre_num", "tipo", "irregularidade"], load_time, strict=False)
    return {
        "silver_bank_complaints": TypedTable(
            ("ano", "trimestre"), (year, first_char_int("trimestre")), lambda new: api.bank_complaint_rows(new.responses),
            silver.dedup_bank_complaints, silver.bank_complaints_typed),
        "silver_ombudsman": TypedTable(
            ("ano", "periodo"), (F.col("ano").cast("int"), F.col("periodo").cast("int")),
            lambda new: api.ombudsman_rows(new.responses), silver.dedup_ombudsman, silver.ombudsman_typed),
        "silver_consortium_complaints": TypedTable(
            ("ano", "semestre"), (year, first_char_int("semestre")),
            lambda new: api.consortium_complaint_rows(new.responses, new.consortium_periods),
            silver.dedup_consortium_complaints, silver.consortium_complaints_typed),
        "silver_bank_irregularities": of_files(
            "bank_irregularity_rows", "trimestre", files.bank_irregularity_load, silver.bank_irregularities_typed),
        "silver_consortium_irregularities": of_files(
            "consortium_irregularity_rows", "semestre", files.consortium_irregularity_load,
            silver.consortium_irregularities_typed),
        "silver_conglomerate_complaints": of_files(
            "conglomerate_complaint_rows", "trimestre", files.conglomerate_load, silver.conglomerate_complaints_typed),
        # the half-year is no part of the catalogue's key, so a new row can replace one of another half-year
        "silver_irregularity_catalog": TypedTable(
            ("ano",), (year,), lambda new: catalog(new.files, new.load_time),
            lambda rows: files.keep_one_per_key(rows, silver.file_key(rows, "irregularity_catalog_rows")),
            silver.irregularity_catalog_typed),
    }


# Analytic tables in dependency order: the columns they are stored by, and the tables they are built from.
ANALYTIC = {
    "complaint_ranking": (("ano", "trimestre"), ("silver_bank_complaints",)),
    "annual_complaint_summary": (("ano",), ("silver_bank_complaints",)),
    "ombudsman_ranking": (("ano", "periodo"), ("silver_ombudsman",)),
    "ombudsman_annual_summary": (("ano",), ("silver_ombudsman",)),
    "consortium_ranking": (("ano", "semestre"), ("silver_consortium_complaints",)),
    "consortium_annual_summary": (("ano",), ("silver_consortium_complaints",)),
    "complaint_ombudsman_risk": (("ano", "trimestre"), ("complaint_ranking", "silver_ombudsman")),
    "annual_source_comparison": (("ano",), ("complaint_ranking", "consortium_ranking")),
    "bank_irregularity_ranking": (("ano", "trimestre"), ("silver_bank_irregularities",)),
    "irregularity_annual_summary": (("ano",), ("silver_bank_irregularities",)),
    "top_irregularities_per_quarter": (("ano", "trimestre"), ("silver_bank_irregularities",)),
    "consortium_irregularity_ranking": (("ano", "semestre"), ("silver_consortium_irregularities",)),
    "institution_irregularity_evolution": (("ano", "trimestre"), ("silver_bank_irregularities",)),
    "consortium_irregularity_annual_summary": (("ano",), ("silver_consortium_irregularities",)),
}


def period_label(columns: Sequence[str | Column]) -> Column:
    """A period as text, ``2024-1`` or ``2024``; missing parts are ``x``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("x")) for p in parts])


def _shortened(periods: set[str], parts: int) -> set[str]:
    """Labels cut to their first ``parts`` parts."""
    return {"-".join(p.split("-")[:parts]) for p in periods}


def _overwrite_periods(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replaces the stored periods that ``df`` has rows of; the others keep their files."""
    (df.hint("rebalance", *[F.col(c) for c in by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def _unseen(frame: DataFrame, key: str, time: str, seen: DataFrame) -> DataFrame:
    """(chave, momento, ...) of the rows that ``seen`` lacks."""
    named = frame.withColumns({"chave": F.col(key).cast("string"), "momento": F.col(time).cast("timestamp")})
    s = seen.select(F.col("chave").alias("__key"), F.col("momento").alias("__time"))
    return named.join(s, F.col("chave").eqNullSafe(F.col("__key")) & F.col("momento").eqNullSafe(F.col("__time")), "left_anti")


def _rows_of(frame: DataFrame, key: str, time: str, fresh: DataFrame) -> DataFrame:
    """The rows of ``frame`` that ``fresh`` lists; those before the earliest of them are not read."""
    first = fresh.agg(F.min("momento")).first()[0]
    late = F.col(time).isNull() if first is None else F.col(time).isNull() | (F.col(time) >= F.lit(first))
    f = fresh.select(F.col("chave").alias("__key"), F.col("momento").alias("__time"))
    return frame.where(late).join(f, F.col(key).cast("string").eqNullSafe(F.col("__key"))
                                  & F.col(time).cast("timestamp").eqNullSafe(F.col("__time")), "left_semi")


def new_inputs(responses: DataFrame, listing: DataFrame, processed: DataFrame, load_time: str) -> tuple[Inputs, DataFrame]:
    """What no earlier run has taken in, and its list for ``processed``.

    Consortium responses wait until the catalogue offers their period to consortia.
    """
    offered = api.consortium_periods(responses).select(
        F.col("ano").cast("int").alias("__year"), F.col("periodo").cast("int").alias("__period")).distinct()
    asked = _unseen(responses.select("request_id", "requested_at", "feed", "ano", "periodo"), "request_id", "requested_at",
                    processed.where("origem = 'resposta'"))
    of_consortia = F.coalesce(F.col("feed") == api.CONSORTIUM_FEED, F.lit(False))
    ready = asked.where(~of_consortia).unionByName(asked.where(of_consortia).join(
        offered, (F.col("ano") == F.col("__year")) & (F.col("periodo") == F.col("__period")), "left_semi"))
    landed = _unseen(listing.select("path", "modification_time"), "path", "modification_time",
                     processed.where("origem = 'arquivo'"))
    fresh = (ready.select(F.lit("resposta").alias("origem"), "chave", "momento")
             .unionByName(landed.select(F.lit("arquivo").alias("origem"), "chave", "momento")).distinct().checkpoint())
    return Inputs(_rows_of(responses, "request_id", "requested_at", fresh.where("origem = 'resposta'")),
                  _rows_of(listing, "path", "modification_time", fresh.where("origem = 'arquivo'")),
                  api.consortium_periods(responses), load_time), fresh


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows only ``new`` and only ``old`` has, load times aside; repeats count."""
    columns = [c for c in new.columns if c not in LOAD_TIMES]
    both = old.select(*columns, F.lit(-1).alias("__n")).unionAll(new.select(*columns, F.lit(1).alias("__n")))
    more = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    came, went = more.agg(F.sum(F.greatest("__n", F.lit(0))), F.sum(F.greatest(-F.col("__n"), F.lit(0)))).first()
    return came or 0, went or 0


class _Store:
    """The stored tables of one folder and what this run changed in them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.by: dict[str, tuple[str, ...]] = {}
        self.schemas: dict = {}
        self.touched: dict[str, set[str]] = {}

    def read(self, name: str, periods: set[str] | None = None, parts: int | None = None) -> DataFrame:
        """A stored table, or only its rows of ``periods`` by the first ``parts`` period columns."""
        schema = self.schemas[name]
        rows = stored_rows(self.spark, table_path(self.root, name), schema).select(*[f"`{c}`" for c in schema.names])
        return rows if periods is None else rows.where(period_label(self.by[name][:parts]).isin(*sorted(periods)))

    def put(self, name: str, by: tuple[str, ...], periods: set[str], build: Callable[[], DataFrame]) -> tuple:
        """Replaces the ``periods`` of a table by what ``build`` gives, which has no other rows; returns the changes."""
        self.by[name], self.touched[name] = by, periods
        if not periods and table_exists(self.spark, self.root, name):
            stored = read_table(self.spark, self.root, name)
            self.schemas[name] = T.StructType([T.StructField(f.name, T.IntegerType() if f.name in by else f.dataType)
                                               for f in stored.schema])
            n = stored.count()
            return name, n, n, 0, 0
        df = build()
        self.schemas[name] = df.schema
        if not periods:
            return name, 0, 0, 0, 0
        df, before = df.checkpoint(), self.read(name).count()
        came, went = row_changes(self.read(name, periods), df) if before else (df.count(), 0)
        _overwrite_periods(df, table_path(self.root, name), by)
        return name, before, self.read(name).count(), came, went


def _merge_raw(spark: SparkSession, root: str, name: str, table: TypedTable, new: Inputs) -> tuple[set[str], DataFrame]:
    """Takes new raw rows in; returns their periods and all latest raw rows of these."""
    rows = table.load(new)
    columns = rows.columns
    rows = rows.withColumn(PERIOD, period_label(table.raw_period)).checkpoint()
    # as many as there are quarters or half-years, however large the table
    periods = {r[0] for r in rows.select(PERIOD).distinct().collect()}
    if not periods:
        return periods, rows.select(*columns)
    path = table_path(root, name.replace("silver_", "latest_"))
    old = stored_rows(spark, path, rows.schema).where(F.col(PERIOD).isin(*sorted(periods)))
    kept = table.latest(rows.unionByName(old).select(*columns)).withColumn(PERIOD, period_label(table.raw_period)).checkpoint()
    _overwrite_periods(kept, path, (PERIOD,))
    return periods, kept.select(*columns)


def refresh_changed(spark: SparkSession, responses: DataFrame, listing: DataFrame, root: str,
                    load_time: str | None = None) -> DataFrame:
    """Takes new responses and files into the tables under ``root``; one row per table with what changed.

    ``responses`` and ``listing`` are the whole fetch log and download folder.
    The first run finds no tables and builds them all.
    """
    ensure_checkpoint_dir(spark)
    done = table_path(root, PROCESSED)
    schema = spark.createDataFrame([], PROCESSED_SCHEMA).schema
    new, fresh = new_inputs(responses, listing, stored_rows(spark, done, schema), load_time or raw.now_iso())
    store = _Store(spark, root)

    def typed(item: tuple[str, TypedTable]) -> tuple:
        name, table = item
        periods, rows = _merge_raw(spark, root, name, table, new)
        return store.put(name, table.period, periods, lambda: table.build(rows))

    def analytic(name: str) -> tuple:
        by, sources = ANALYTIC[name]
        periods = set().union(*[_shortened(store.touched[s], len(by)) for s in sources])
        build = dict(analytic_tables(lambda source: store.read(source, periods, len(by))))[name]
        return store.put(name, by, periods, build)
    later = [n for n, (_, sources) in ANALYTIC.items() if any(s in ANALYTIC for s in sources)]
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        report = [*pool.map(typed, typed_tables().items()), *pool.map(analytic, [n for n in ANALYTIC if n not in later])]
        report += pool.map(analytic, later)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(done)
    return spark.createDataFrame(report, "tabela string, linhas_antes long, linhas_depois long, entraram long, sairam long")


def _halfway(df: DataFrame, time: str) -> Column:
    """The moment halfway between the earliest and the latest."""
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    low, high = df.agg(F.min(micros), F.max(micros)).first()
    return F.timestamp_micros(F.lit(None if low is None else low + (high - low) // 2).cast("long"))


def incremental_refresh(spark: SparkSession, root: str, requested_until: str | None = None,
                        modified_until: str | None = None) -> DataFrame:
    """What changes in each table when the later responses and files are taken in after the earlier ones.

    The first run sees what was requested or modified up to a moment, by default
    halfway through each table; the second run sees everything.  Writes into a
    fresh folder under the session's checkpoint folder.
    """
    responses, listing = read_table(spark, root, "api_responses"), read_table(spark, root, "landed_files")
    asked = F.lit(requested_until).cast("timestamp") if requested_until else _halfway(responses, "requested_at")
    landed = F.lit(modified_until).cast("timestamp") if modified_until else _halfway(listing, "modification_time")
    tables = work_folder(spark, "incremental")
    refresh_changed(spark, responses.where(F.col("requested_at") <= asked),
                    listing.where(F.col("modification_time") <= landed), tables)
    return refresh_changed(spark, responses, listing, tables)
