"""Distinct institutions and irregularity types over any span of quarters.

Distinct counts of quarters can't be added, because what occurs in several of
them counts once.  What can be added is how many members of a quarter occurred
last in which earlier quarter: a span counts a member in the first of its
quarters that has it, which is where the last occurrence lies before the span.
So each quarter stores a few such numbers, beside one table with the quarter
that each member was last seen in.  A new quarter needs only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regrank.plans import silver
from regrank.session import ensure_checkpoint_dir, work_folder

KINDS = {"instituicoes": ["instituicao_financeira"], "tipos": ["irregularidade"],
         "combinacoes": ["instituicao_financeira", "irregularidade"]}
TOTAL = "total_procedentes"
# A quarter as one number, and the number before all quarters.
QUARTER, NEVER = "trimestre_num", 0
MEMBERS, LINKS = "ultimos", "ligacoes"
MEMBER_SCHEMA = "especie string, membro array<string>, trimestre_num int, ate int"
LINK_SCHEMA = "especie string, anterior int, n long, trimestre_num int"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replace_partitions(df: DataFrame, column: str, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def add_quarters(typed: DataFrame, folder: str) -> None:
    """Stores what the quarters of ``typed`` contribute; they must be later than all stored ones.

    Rows without year or quarter are left out.  Adding quarters again that an
    interrupted run stored in part replaces what it wrote.
    """
    spark = typed.sparkSession
    ensure_checkpoint_dir(spark)
    rows = typed.where("ano IS NOT NULL AND trimestre IS NOT NULL").withColumn(QUARTER, F.col("ano") * 10 + F.col("trimestre"))
    members = _stored(spark, f"{folder}/{MEMBERS}", MEMBER_SCHEMA)
    last = members.agg(F.max("ate")).first()[0] or NEVER
    first, newest = rows.agg(F.min(QUARTER), F.max(QUARTER)).first()
    if first is None:
        return
    if first <= last:
        raise ValueError(f"quarter {first} is not later than the stored {last}; build the spans anew")

    found = None
    for kind, columns in KINDS.items():
        part = rows.dropna(subset=columns).select(F.lit(kind).alias("especie"), F.array(*columns).alias("membro"), QUARTER).distinct()
        found = part if found is None else found.unionByName(part)
    known = members.where(F.col("ate") == last).drop("ate")
    in_time = Window.partitionBy("especie", "membro").orderBy(QUARTER)
    seen = known.unionByName(found).withColumn("anterior", F.coalesce(F.lag(QUARTER).over(in_time), F.lit(NEVER))).checkpoint()

    links = seen.where(F.col(QUARTER) > last).groupBy("especie", "anterior", QUARTER).agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy(QUARTER).agg(F.sum("qtd_procedentes").alias("n")).select(
        F.lit(TOTAL).alias("especie"), F.lit(NEVER).alias("anterior"), QUARTER, "n")
    _replace_partitions(links.unionByName(totals), QUARTER, f"{folder}/{LINKS}")
    # written last: with it the quarters count as stored
    latest = seen.groupBy("especie", "membro").agg(F.max(QUARTER).alias(QUARTER)).withColumn("ate", F.lit(newest))
    _replace_partitions(latest, "ate", f"{folder}/{MEMBERS}")


def span_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts for every span of stored quarters, from the stored numbers alone."""
    links = _stored(spark, f"{folder}/{LINKS}", LINK_SCHEMA)
    quarters = sorted(r[0] for r in links.select(QUARTER).distinct().collect())
    at = F.array(*map(F.lit, quarters)).cast("array<int>")
    # a link counts in all spans that begin behind the earlier quarter and reach the later one
    begins = F.filter(at, lambda q: (q > F.col("anterior")) & (q <= F.col(QUARTER)))
    kinds = [*KINDS, TOTAL]
    per_quarter = links.withColumn("de", F.explode(begins)).groupBy("de", QUARTER).agg(
        *[F.sum(F.when(F.col("especie") == k, F.col("n"))).alias(k) for k in kinds])
    so_far = Window.partitionBy("de").orderBy(QUARTER)
    return per_quarter.select(
        F.floor(F.col("de") / 10).cast("int").alias("ano_de"), (F.col("de") % 10).alias("trimestre_de"),
        F.floor(F.col(QUARTER) / 10).cast("int").alias("ano_ate"), (F.col(QUARTER) % 10).alias("trimestre_ate"),
        *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).alias(k) for k in KINDS], F.sum(TOTAL).over(so_far).alias(TOTAL))


def irregularity_span_counts(spark: SparkSession, root: str) -> DataFrame:
    """Institutions, irregularity types and upheld complaints for every span of quarters.

    The newest quarter is added to the stored ones before it, as a later load would.
    """
    folder = work_folder(spark, "spans")
    typed = silver.silver_bank_irregularities(spark, root).select("ano", "trimestre", *KINDS["combinacoes"], "qtd_procedentes").checkpoint()
    newest = typed.where("ano IS NOT NULL AND trimestre IS NOT NULL").agg(F.max(F.struct("ano", "trimestre"))).first()[0]
    if newest is not None:
        is_new = (F.col("ano") == newest.ano) & (F.col("trimestre") == newest.trimestre)
        add_quarters(typed.where(~is_new), folder)
        add_quarters(typed.where(is_new), folder)
    return span_counts(spark, folder)
