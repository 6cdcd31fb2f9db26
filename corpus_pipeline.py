"""A training corpus from raw documents.

Texts without a language go, one of each group of near-duplicates stays,
documents that contain benchmark items go, the sources are mixed to their target
weights, and the mix is cut into shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm import decontamination, language_id, mixing, sharding, simhash_dedup
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    model = language_id.learn_languages(docs.where(~language_id.held_out()).select("doc_id", "text", "lang"))
    known = language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most two bits apart."""
    return simhash_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with shard and slot, in shards of equal row counts."""
    sized = docs.withColumn("__size", sharding.document_size())
    return sharding.shard_rows(sized, "__size").drop("__size")


STAGES = [
    ("language ID", with_language),
    ("SimHash near-dedup", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's rows are written under the checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
