"""Jobs over the download folder: inventory, classification, loads.

The folder is read as a binary-file listing (``path``, ``file_name``,
``length``, ``modification_time``, ``content``), as
``spark.read.format("binaryFile")`` returns it.  Files are classified by
the names in their header line, never by file name, and each dataset is
loaded by aligning columns on normalized header names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.functions.text import first_digit_run
from regrank.operators.dedup import latest_per_key, raw_tiebreak
from regrank.sources.api import BANK_RAW_COLUMNS
from regrank.sources.delimited import (decoded, explode_delimited, has_header, header_cells, line_count, normalized_name,
                                       other_columns)

# Dataset types assigned from header names.
CATALOG = "tabela_irregularidades_bancos"
BANK_IRREGULARITIES = "irregularidades_bancos"
CONSORTIUM_IRREGULARITIES = "irregularidades_consorcios"
CONGLOMERATE = "reclamacoes_conglomerado"
CONSORTIUM_COMPLAINTS = "reclamacoes_consorcios"
BANK_COMPLAINTS = "reclamacoes_bancos"
UNKNOWN = "desconhecido"
ERROR = "erro"

# Header names (as written in the files) that decide the type.
H_APLICACAO = "Aplicação"
H_IRREGULARIDADE = "Irregularidade"
H_INSTITUICAO = "Instituição financeira"
H_ADMINISTRADORA = "Administradora de consórcio"
H_CONGLOMERADO = "Conglomerado"
H_SEMESTRE = "Semestre"
H_TRIMESTRE = "Trimestre"

# Log statuses.
STATUS_DONE = "processado"
STATUS_UNCLASSIFIED = "nao_classificado"
STATUS_ERROR = "erro"

# Raw columns kept by each file load (normalized names).
BANK_IRREGULARITY_COLUMNS = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira", "irregularidade",
    "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
    "quantidade_de_reclamacoes_procedentes", "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas",
)
CONSORTIUM_IRREGULARITY_COLUMNS = (
    "ano", "semestre", "cnpj_ac", "administradora_de_consorcio", "irregularidade",
    "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
)
CONGLOMERATE_COLUMNS = (
    "ano", "trimestre", "categoria", "tipo", "cnpj_if", "conglomerado", "instituicao_financeira", "indice",
    "quantidade_total_de_reclamacoes_respondidas", "quantidade_de_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_procedentes_extrapoladas", "quantidade_total_de_reclamacoes_analisadas",
)
CATALOG_COLUMNS = ("ano", "trimestre", "tipo", "irregularidade", "aplicacao")
BANK_COMPLAINT_FILE_COLUMNS = BANK_RAW_COLUMNS
CONSORTIUM_COMPLAINT_FILE_COLUMNS = (
    "ano", "semestre", "cnpj_ac", "administradora_de_consorcio", "indice",
    "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
    "quantidade_de_clientes_consorciados",
)


def read_folder(spark: SparkSession, folder: str, manifest: DataFrame | None = None,
                glob: str | None = None) -> DataFrame:
    """The download folder as a listing: ``path, file_name, length, modification_time, content``.

    Spark's binary-file source skips zero-byte and ``_``-prefixed files.
    When the caller knows which files were saved, ``manifest`` (a frame with
    a ``path`` column, same path form as the listing) is left-joined, so
    every expected file appears; files the source skipped get length 0 and
    empty content, which classification reports as ``erro``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    found = reader.load(folder).select(
        "path", F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"), "content")
    if manifest is not None:
        found = manifest.select("path").distinct().join(found, "path", "left").select(
            "path", F.coalesce("length", F.lit(0).cast("bigint")).alias("length"), "modification_time",
            F.coalesce("content", F.lit(b"")).alias("content"))
    name, _ = path_parts("path")
    return found.select("path", name.alias("file_name"), "length", "modification_time", "content")


def path_parts(path: str | Column) -> tuple[Column, Column]:
    """(file name, parent folder) of a '/'-separated path."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    return F.element_at(parts, -1), F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def inventory(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Listed files whose path ends in ``suffix`` (case-sensitive), with their year folder."""
    name, folder = path_parts("path")
    return files.where(F.col("path").endswith(suffix)).select("path", name.alias("file_name"),
                                                                folder.alias("ano_pasta"))


def pdf_inventory_of(files: DataFrame) -> DataFrame:
    """PDF documents in the folder with their size."""
    name, folder = path_parts("path")
    return files.where(F.col("path").endswith(".pdf")).select(
        "path", name.alias("file_name"), folder.alias("ano_pasta"), F.col("length").cast("bigint").alias("length"))


def classify_header(body: str | Column) -> Column:
    """Dataset type from the header names of a body; the first matching rule wins."""
    def has(x: str) -> Column:
        return has_header(body, x)
    return (F.when(has(H_APLICACAO) & has(H_IRREGULARIDADE) & ~has(H_INSTITUICAO) & ~has(H_ADMINISTRADORA),
                   F.lit(CATALOG))
            .when(has(H_IRREGULARIDADE) & has(H_INSTITUICAO), F.lit(BANK_IRREGULARITIES))
            .when(has(H_IRREGULARIDADE) & has(H_ADMINISTRADORA), F.lit(CONSORTIUM_IRREGULARITIES))
            .when(has(H_CONGLOMERADO), F.lit(CONGLOMERATE))
            .when(has(H_SEMESTRE) & has(H_ADMINISTRADORA), F.lit(CONSORTIUM_COMPLAINTS))
            .when(has(H_TRIMESTRE) & has(H_INSTITUICAO) & ~has(H_IRREGULARIDADE), F.lit(BANK_COMPLAINTS))
            .otherwise(F.lit(UNKNOWN)))


def with_type(files: DataFrame) -> DataFrame:
    """Listed CSVs with ``file_name``, ``ano_pasta`` and ``tipo_detectado`` added (content kept)."""
    name, folder = path_parts("path")
    empty = F.coalesce(F.octet_length("content"), F.lit(0)) == 0
    kind = F.when(empty, F.lit(ERROR)).otherwise(classify_header("content"))
    return (files.where(F.col("path").endswith(".csv"))
            .select("path", "content", name.alias("file_name"), folder.alias("ano_pasta"),
                    kind.alias("tipo_detectado")))


def classify(files: DataFrame) -> DataFrame:
    """Every listed CSV with its detected type and number of data rows."""
    typed = with_type(files)
    rows = F.when(F.col("tipo_detectado") == ERROR, F.lit(0).cast("bigint")).otherwise(
        line_count(decoded("content")))
    return typed.select("path", "file_name", "ano_pasta", "tipo_detectado", rows.alias("linhas"))


def ingestion_log_of(classified: DataFrame, run_started: str) -> DataFrame:
    """One audited row per listed file: type, rows, status and the run's start time."""
    status = (F.when(F.col("tipo_detectado") == UNKNOWN, F.lit(STATUS_UNCLASSIFIED))
              .when(F.col("tipo_detectado") == ERROR, F.lit(STATUS_ERROR))
              .otherwise(F.lit(STATUS_DONE)))
    return classified.select("path", F.col("file_name").alias("arquivo"), "ano_pasta", "tipo_detectado",
                             "linhas", status.alias("status"), F.lit(run_started).alias("data_processamento"))


def ingestion_summary_of(log: DataFrame) -> DataFrame:
    """Files and data rows per detected type and status."""
    return log.groupBy("tipo_detectado", "status").agg(F.count(F.lit(1)).alias("arquivos"),
                                                       F.sum("linhas").cast("bigint").alias("linhas"))


def ingestion_by_year_of(log: DataFrame) -> DataFrame:
    """Files, data rows, unclassified and failed files per year folder."""
    return log.groupBy("ano_pasta").agg(
        F.count(F.lit(1)).alias("arquivos"), F.sum("linhas").cast("bigint").alias("linhas"),
        F.count_if(F.col("status") == STATUS_UNCLASSIFIED).alias("nao_classificados"),
        F.count_if(F.col("status") == STATUS_ERROR).alias("erros"))


def header_names(files: DataFrame) -> DataFrame:
    """Every raw header name seen, its normalized form, collisions and file counts."""
    cells = (files.where(F.col("path").endswith(".csv"))
             .select("path", F.explode(F.array_distinct(header_cells("content"))).alias("nome_original")))
    names = cells.groupBy("nome_original").agg(F.count_distinct("path").alias("arquivos"))
    named = names.withColumn("nome_normalizado", normalized_name(F.col("nome_original")))
    per_norm = named.groupBy("nome_normalizado").agg(F.count(F.lit(1)).alias("__variants"))
    return (named.join(per_norm, "nome_normalizado", "left")
            .select("nome_original", "nome_normalizado", (F.col("__variants") > 1).alias("colisao"), "arquivos"))


def files_of_type(files: DataFrame, kind: str) -> DataFrame:
    """Listed files (with content) classified as ``kind``."""
    return with_type(files).where(F.col("tipo_detectado") == kind)


def load_rows(files: DataFrame, kind: str, columns: Sequence[str]) -> DataFrame:
    """Data rows of the files of one type, aligned by normalized header name."""
    return explode_delimited(files_of_type(files, kind), "content", columns,
                             keep=[F.col("file_name").alias("_arquivo_origem")])


def keep_one_per_key(rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """One row per raw key: greatest file name, then greatest remaining columns."""
    return latest_per_key(rows, key, ["_arquivo_origem"] + raw_tiebreak(rows, exclude=("_arquivo_origem",)))


def _period_number(col: str, strict: bool) -> Column:
    """First digit run as bigint; strict makes a non-NULL value without digits an error."""
    if strict:
        return F.regexp_extract(F.col(col), r"(\d+)", 1).cast("bigint")
    return first_digit_run(col)


def load_dataset(files: DataFrame, kind: str, columns: Sequence[str], period: str, period_num: str,
                 key: Sequence[str], load_time: str, strict: bool = True, every_column: bool = False) -> DataFrame:
    """Raw table of one file dataset: period number derived, one row per raw key.

    ``every_column`` also keeps columns that only some of the files have.
    """
    if every_column:
        columns = [*columns, *other_columns(files_of_type(files, kind), "content", columns)]
    rows = load_rows(files, kind, columns).withColumn(period_num, _period_number(period, strict))
    kept = keep_one_per_key(rows, [F.col(k) for k in key])
    return kept.select(*columns, period_num, "_arquivo_origem", F.lit(load_time).alias("_data_carga"))


def bank_irregularity_load(files: DataFrame, load_time: str, every_column: bool = False) -> DataFrame:
    """Bank irregularity files -> raw table (key: year, quarter number, institution, irregularity).

    A quarter without digits stops the load: such a file has a layout the
    key cannot describe.
    """
    return load_dataset(files, BANK_IRREGULARITIES, BANK_IRREGULARITY_COLUMNS, "trimestre", "trimestre_num",
                        ["ano", "trimestre_num", "instituicao_financeira", "irregularidade"], load_time,
                        every_column=every_column)


def consortium_irregularity_load(files: DataFrame, load_time: str, every_column: bool = False) -> DataFrame:
    """Consortium irregularity files -> raw table."""
    return load_dataset(files, CONSORTIUM_IRREGULARITIES, CONSORTIUM_IRREGULARITY_COLUMNS, "semestre",
                        "semestre_num", ["ano", "semestre_num", "administradora_de_consorcio", "irregularidade"],
                        load_time, strict=False, every_column=every_column)


def conglomerate_load(files: DataFrame, load_time: str, every_column: bool = False) -> DataFrame:
    """Complaints-by-conglomerate files -> raw table."""
    return load_dataset(files, CONGLOMERATE, CONGLOMERATE_COLUMNS, "trimestre", "trimestre_num",
                        ["ano", "trimestre_num", "cnpj_if", "instituicao_financeira"], load_time, strict=False, every_column=every_column)


def catalog_load(files: DataFrame, load_time: str, every_column: bool = False) -> DataFrame:
    """Irregularity reference tables -> raw catalogue (quarter number NULL without digits)."""
    return load_dataset(files, CATALOG, CATALOG_COLUMNS, "trimestre", "trimestre_num",
                        ["ano", "trimestre_num", "tipo", "irregularidade"], load_time, strict=False, every_column=every_column)


def bank_complaint_file_rows(files: DataFrame) -> DataFrame:
    """Every data row of the bank complaint files (repeats kept), by normalized name."""
    return load_rows(files, BANK_COMPLAINTS, BANK_COMPLAINT_FILE_COLUMNS)


def consortium_complaint_file_rows(files: DataFrame) -> DataFrame:
    """Every data row of the consortium complaint files (repeats kept)."""
    return load_rows(files, CONSORTIUM_COMPLAINTS, CONSORTIUM_COMPLAINT_FILE_COLUMNS)


LOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("arquivo", T.StringType()),
    T.StructField("ano_pasta", T.StringType()), T.StructField("tipo_detectado", T.StringType()),
    T.StructField("linhas", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("data_processamento", T.StringType()),
])
