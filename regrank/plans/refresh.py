"""Full rebuild of every table, in dependency order.

Raw tables are loaded from the fetch log, the download folder and the
document table of ``source_root`` and written under ``out_root`` with the
names the typed jobs read; typed and analytic tables are then built from
``out_root`` and written beside them.  ``out_root`` should be a new
location: nothing is written over a table the run reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.plans import documents, gold, raw, reports, silver
from regrank.plans.census import census
from regrank.plans.raw_guard import refuse_unfetched, write_bank_complaints_from_log
from regrank.plans.sinks import register_table, write_table
from regrank.session import work_folder
from regrank.sources import api, files
from regrank.sources.tables import read_table, table_path

# Typed tables rebuilt from the raw tables, in dependency order.
TYPED_TABLES = (
    ("silver_bank_complaints", silver.silver_bank_complaints),
    ("silver_ombudsman", silver.silver_ombudsman),
    ("silver_consortium_complaints", silver.silver_consortium_complaints),
    ("silver_bank_irregularities", silver.silver_bank_irregularities),
    ("silver_consortium_irregularities", silver.silver_consortium_irregularities),
    ("silver_conglomerate_complaints", silver.silver_conglomerate_complaints),
    ("silver_irregularity_catalog", silver.silver_irregularity_catalog),
)


# Typed tables (integer ``ano``) and the largest analytic table are written
# partitioned by year, so period filters read only their year.
PARTITIONED_BY_YEAR = ("ano",)
LARGE_ANALYTIC_TABLES = ("bank_irregularity_ranking",)


def analytic_tables(t: Callable[[str], DataFrame]) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Analytic tables as builders over already written tables (``t(name)`` reads one)."""
    return [
        ("complaint_ranking", lambda: gold.rank_complaints(t("silver_bank_complaints"))),
        ("annual_complaint_summary", lambda: gold.summarize_complaints_by_year(t("silver_bank_complaints"))),
        ("ombudsman_ranking", lambda: gold.rank_ombudsman(t("silver_ombudsman"))),
        ("ombudsman_annual_summary", lambda: gold.summarize_ombudsman_by_year(t("silver_ombudsman"))),
        ("consortium_ranking", lambda: gold.rank_consortia(t("silver_consortium_complaints"))),
        ("consortium_annual_summary", lambda: gold.summarize_consortia_by_year(t("silver_consortium_complaints"))),
        ("complaint_ombudsman_risk", lambda: gold.enrich_with_ombudsman(t("complaint_ranking"), t("silver_ombudsman"))),
        ("annual_source_comparison", lambda: gold.compare_sources_by_year(t("complaint_ranking"),
                                                                          t("consortium_ranking"))),
        ("bank_irregularity_ranking", lambda: gold.rank_bank_irregularities(t("silver_bank_irregularities"))),
        ("irregularity_annual_summary", lambda: gold.summarize_irregularities_by_year(
            t("silver_bank_irregularities"))),
        ("top_irregularities_per_quarter", lambda: gold.top_irregularities(t("silver_bank_irregularities"))),
        ("consortium_irregularity_ranking", lambda: gold.rank_consortium_irregularities(
            t("silver_consortium_irregularities"))),
        ("institution_irregularity_evolution", lambda: gold.irregularity_evolution(t("silver_bank_irregularities"))),
        ("consortium_irregularity_annual_summary", lambda: gold.summarize_consortium_irregularities_by_year(
            t("silver_consortium_irregularities"))),
        ("conglomerate_quarter_totals", lambda: gold.summarize_conglomerates(t("silver_conglomerate_complaints"))),
        ("irregularity_macro_rollup", lambda: reports.macro_rollup(t("silver_bank_irregularities"))),
        ("catalog_coverage", lambda: gold.uncatalogued_irregularities(t("silver_bank_irregularities"),
                                                                      t("silver_irregularity_catalog"))),
        ("risk_tier_distribution", lambda: reports.tier_distribution(t("complaint_ombudsman_risk"))),
    ]


def layer_of(name: str) -> str:
    """Catalog layer of a rebuilt table: raw loads, typed tables, or analytic tables."""
    if name in RAW_OUTPUTS:
        return "bronze"
    return "silver" if name.startswith("silver_") else "gold"


# Tables the rebuild writes straight from the fetch log, the folder and the documents.
RAW_OUTPUTS = ("bank_complaint_extracts", "ombudsman_records", "consortium_complaint_extracts", "fetch_status",
               "ingestion_log", "bank_irregularity_rows", "consortium_irregularity_rows",
               "conglomerate_complaint_rows", "irregularity_catalog_rows", "document_fields")


def rebuild(spark: SparkSession, source_root: str, out_root: str, load_time: str | None = None,
            force: bool = False, publish: bool = False) -> DataFrame:
    """Rebuilds all raw, typed and analytic tables; returns their row counts.

    With ``publish``, every written table is also registered in the catalog
    as ``bronze.<name>``, ``silver.<name>`` or ``gold.<name>`` over its files.
    """
    stamp = load_time or raw.now_iso()
    responses = read_table(spark, source_root, "api_responses")
    listing = read_table(spark, source_root, "landed_files")
    written = []

    def put(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        write_table(df, out_root, name, partition_by)
        written.append(name)

    # raw layer: fetch log
    write_bank_complaints_from_log(spark, responses, out_root, force=force)
    written.append("bank_complaint_extracts")
    refuse_unfetched(spark, responses, api.OMBUDSMAN_FEED, out_root, "ombudsman_records", force)
    put("ombudsman_records", api.ombudsman_rows(responses))
    refuse_unfetched(spark, responses, api.CONSORTIUM_FEED, out_root, "consortium_complaint_extracts", force)
    put("consortium_complaint_extracts", api.consortium_complaint_rows(
        responses, api.consortium_periods(responses), every_column=True))
    put("fetch_status", api.failed_requests_of(responses).unionByName(
        responses.where(~api.failed(responses)).select(
            "request_id", "feed", F.col("ano").cast("int").alias("ano"),
            F.col("periodo").cast("int").alias("periodo"), "tipo_periodo",
            F.col("status").cast("int").alias("status"), "error")))
    # raw layer: download folder
    put("ingestion_log", files.ingestion_log_of(files.classify(listing), stamp))
    put("bank_irregularity_rows", files.bank_irregularity_load(listing, stamp, every_column=True))
    put("consortium_irregularity_rows", files.consortium_irregularity_load(listing, stamp, every_column=True))
    put("conglomerate_complaint_rows", files.conglomerate_load(listing, stamp, every_column=True))
    put("irregularity_catalog_rows", files.catalog_load(listing, stamp, every_column=True))
    # documents
    put("document_fields", documents.extract_fields(read_table(spark, source_root, "methodology_documents")))
    # typed layer from the raw tables just written; analytic layer from the typed tables
    for name, build in TYPED_TABLES:
        put(name, build(spark, out_root), PARTITIONED_BY_YEAR)
    for name, build in analytic_tables(lambda n: read_table(spark, out_root, n)):
        put(name, build(), PARTITIONED_BY_YEAR if name in LARGE_ANALYTIC_TABLES else ())
    if publish:
        for name in written:
            register_table(spark, layer_of(name), name, table_path(out_root, name))
    return census(spark, out_root, written).select("tabela", "registros")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds every table from the fetch log, the download folder and documents.

    Writes into a fresh folder under the session's checkpoint folder and
    returns the row count of each table written.
    """
    return rebuild(spark, root, work_folder(spark, "refresh"))
