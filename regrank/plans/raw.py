"""Raw tables from the fetch log and the download folder, and their diagnostics.

Functions of ``(spark, root, ...)`` read ``api_responses`` or
``landed_files`` from the folder ``root``.  Loads that stamp a load time or
a run start take it as a parameter (ISO text); by default the current UTC
time, fixed once per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions.text import first_digit_run
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources import api, files, records
from regrank.sources.tables import read_table, table_path


def now_iso() -> str:
    """Current UTC time as zoneless ISO text with microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


# --- fetch log -----------------------------------------------------------------


def bank_complaints_api_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw bank complaints: one row per data line of every good CSV response."""
    return api.bank_complaint_rows(_responses(spark, root))


def ombudsman_api_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw ombudsman records unwrapped from the JSON responses."""
    return api.ombudsman_rows(_responses(spark, root))


def consortium_period_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Periods the catalogue offers to consortia."""
    return api.consortium_periods(_responses(spark, root))


def consortium_api_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw consortium complaints for the catalogued periods."""
    responses = _responses(spark, root)
    return api.consortium_complaint_rows(responses, api.consortium_periods(responses))


def ombudsman_period_list(spark: SparkSession, root: str) -> DataFrame:
    """Ombudsman periods published by the discovery call."""
    return api.ombudsman_periods(_responses(spark, root))


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Periods with and without data and records fetched, per feed."""
    return api.extraction_summary_of(_responses(spark, root))


def refetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Periods still to fetch after a stopped or partly failed run."""
    return api.refetch_manifest_of(_responses(spark, root))


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every failed request."""
    return api.failed_requests_of(_responses(spark, root))


def api_header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Column layouts of the CSV feeds over time."""
    return api.header_layouts(_responses(spark, root))


# --- download folder -----------------------------------------------------------


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """CSV files in the download folder with their year folder."""
    return files.inventory(_files(spark, root))


def pdf_inventory(spark: SparkSession, root: str) -> DataFrame:
    """PDF documents in the download folder with their size."""
    return files.pdf_inventory_of(_files(spark, root))


def file_classification(spark: SparkSession, root: str) -> DataFrame:
    """Detected dataset type and data rows of every CSV."""
    return files.classify(_files(spark, root))


def ingestion_log(spark: SparkSession, root: str, run_started: str | None = None) -> DataFrame:
    """Audited log row per CSV file."""
    return files.ingestion_log_of(files.classify(_files(spark, root)), run_started or now_iso())


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per type and status."""
    return files.ingestion_summary_of(ingestion_log(spark, root))


def ingestion_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per year folder."""
    return files.ingestion_by_year_of(ingestion_log(spark, root))


def file_header_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw header names, their normalized names and collisions."""
    return files.header_names(_files(spark, root))


def bank_irregularity_file_load(spark: SparkSession, root: str, load_time: str | None = None) -> DataFrame:
    """Raw bank irregularities from the downloaded files."""
    return files.bank_irregularity_load(_files(spark, root), load_time or now_iso())


def consortium_irregularity_file_load(spark: SparkSession, root: str, load_time: str | None = None) -> DataFrame:
    """Raw consortium irregularities from the downloaded files."""
    return files.consortium_irregularity_load(_files(spark, root), load_time or now_iso())


def conglomerate_complaint_file_load(spark: SparkSession, root: str, load_time: str | None = None) -> DataFrame:
    """Raw complaints by conglomerate from the downloaded files."""
    return files.conglomerate_load(_files(spark, root), load_time or now_iso())


def irregularity_catalog_file_load(spark: SparkSession, root: str, load_time: str | None = None) -> DataFrame:
    """Raw irregularity catalogue from the downloaded files."""
    return files.catalog_load(_files(spark, root), load_time or now_iso())


def load_records(listing: DataFrame, out_root: str) -> None:
    """Writes the sound records as table ``csv_records`` and the others, with their reason, as ``csv_quarantine``."""
    found = records.read_records(listing).checkpoint()
    write_table(found.where(F.col("situacao") == records.SOUND), out_root, "csv_records")
    write_table(found.where(F.col("situacao") != records.SOUND), out_root, "csv_quarantine")


def csv_record_load(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the downloaded CSV files, sound or quarantined, as written."""
    out = work_folder(spark, "csv-records")
    load_records(_files(spark, root).where(F.col("path").endswith(".csv")), out)
    return read_table(spark, out, "csv_records").unionByName(read_table(spark, out, "csv_quarantine"))


# --- files against the API -----------------------------------------------------


def _file_key(ano: str, period: str, name: str) -> list[Column]:
    return [F.col(ano).cast("int").alias("__ano"), first_digit_run(period).alias("__per"),
            F.col(name).alias("__name")]


def overlap_counts(file_rows: DataFrame, existing: DataFrame, file_key: list[Column],
                   existing_key: list[Column]) -> DataFrame:
    """How many file rows have their key loaded already (NULL equals NULL).

    File rows are first counted per key, so the join sees one row per key
    whatever the skew, and duplicates on the existing side are removed, so
    they never inflate the count: redundantes + complementares = total.
    """
    per_key = file_rows.groupBy(*file_key).agg(F.count(F.lit(1)).alias("__n"))
    known = existing.select(*[c.alias(f"__e{i}") for i, c in enumerate(existing_key)]).distinct() \
        .withColumn("__hit", F.lit(True))
    names = ["__ano", "__per", "__name"]
    cond = None
    for i, n in enumerate(names):
        c = per_key[n].eqNullSafe(known[f"__e{i}"])
        cond = c if cond is None else cond & c
    joined = per_key.join(known, cond, "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("__hit"), F.col("__n"))), F.lit(0)).cast("bigint").alias("redundantes"),
        F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).cast("bigint")
         .alias("complementares"))


def _bank_existing_key() -> list[Column]:
    return [F.col("ano_extracao").cast("int"), F.col("periodo_extracao").cast("bigint"),
            F.col("instituicao_financeira")]


def bank_file_api_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded bank complaint rows already loaded from the API, and the rest."""
    rows = files.bank_complaint_file_rows(_files(spark, root))
    existing = read_table(spark, root, "bank_complaint_extracts")
    return overlap_counts(rows, existing, _file_key("ano", "trimestre", "instituicao_financeira"),
                          _bank_existing_key())


def consortium_file_api_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded consortium complaint rows already loaded from the API, and the rest."""
    rows = files.consortium_complaint_file_rows(_files(spark, root))
    existing = read_table(spark, root, "consortium_complaint_extracts")
    return overlap_counts(rows, existing, _file_key("ano", "semestre", "administradora_de_consorcio"),
                          [F.col("_ano_extracao").cast("int"), F.col("_periodo_extracao").cast("bigint"),
                           F.col("administradora_de_consorcio")])


def _complementary_bank_rows(file_rows: DataFrame, existing: DataFrame) -> DataFrame:
    keyed = file_rows.select("*", *_file_key("ano", "trimestre", "instituicao_financeira"))
    known = existing.select(*[c.alias(f"__e{i}") for i, c in enumerate(_bank_existing_key())]).distinct()
    cond = (keyed["__ano"].eqNullSafe(known["__e0"]) & keyed["__per"].eqNullSafe(known["__e1"])
            & keyed["__name"].eqNullSafe(known["__e2"]))
    return keyed.join(known, cond, "left_anti")


def new_keys_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per year and quarter, downloaded bank complaint rows whose key is not loaded."""
    rows = files.bank_complaint_file_rows(_files(spark, root))
    existing = read_table(spark, root, "bank_complaint_extracts")
    per_key = rows.groupBy(*_file_key("ano", "trimestre", "instituicao_financeira")).agg(
        F.count(F.lit(1)).alias("__n"))
    known = existing.select(*[c.alias(f"__e{i}") for i, c in enumerate(_bank_existing_key())]).distinct()
    cond = (per_key["__ano"].eqNullSafe(known["__e0"]) & per_key["__per"].eqNullSafe(known["__e1"])
            & per_key["__name"].eqNullSafe(known["__e2"]))
    missing = per_key.join(known, cond, "left_anti")
    return missing.groupBy(F.col("__ano").alias("ano"), F.col("__per").alias("trimestre")) \
        .agg(F.sum("__n").cast("bigint").alias("novos"))


def append_complement_of(existing: DataFrame, file_rows: DataFrame, load_time: str) -> DataFrame:
    """The raw bank complaints plus the file rows whose key is not loaded yet.

    Running it again over its own output adds nothing: appended rows carry
    their key's year and quarter as extraction period.
    """
    extra = _complementary_bank_rows(file_rows, existing)
    shaped = extra.select(
        *[(F.col(c) if c in file_rows.columns else F.lit(None).cast(existing.schema[c].dataType)).alias(c)
          for c in existing.columns
          if c not in ("ano_extracao", "periodo_extracao", "tipo_instituicao", "data_carga")],
        F.col("__ano").cast("int").alias("ano_extracao"),
        F.col("__per").cast("int").alias("periodo_extracao"),
        F.lit(api.BANK_INSTITUTION_TYPE).alias("tipo_instituicao"),
        F.lit(load_time).alias("data_carga"))
    return existing.unionByName(shaped.select(*existing.columns))


def append_complement(spark: SparkSession, root: str, load_time: str | None = None) -> DataFrame:
    """Raw bank complaints with the complementary downloaded rows appended."""
    existing = read_table(spark, root, "bank_complaint_extracts")
    rows = files.bank_complaint_file_rows(_files(spark, root))
    return append_complement_of(existing, rows, load_time or now_iso())


def write_append_complement(spark: SparkSession, root: str, out_root: str, load_time: str | None = None) -> str:
    """Writes the raw bank complaints plus the complementary file rows under ``out_root``.

    The result goes to a new location: writing over the table being read
    would lose it if the job failed midway, so ``out_root`` must differ from
    ``root``.
    """
    name = "bank_complaint_extracts"
    if table_path(out_root, name) == table_path(root, name):
        raise ValueError("append_complement must write to a new location, not over the table it reads")
    return write_table(append_complement(spark, root, load_time), out_root, name)
