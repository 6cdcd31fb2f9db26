"""Macro categories of irregularities, learned from the texts of the types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.functions.text import fold_to_ascii
from regrank.plans import silver
from regrank.plans.sinks import write_table
from regrank.session import work_folder
from regrank.sources.tables import read_table

GROUPS = 8
# A word found in more than this share of the types says nothing about a topic.
COMMON_SHARE = 0.25
# Clusterings tried; the tightest one is kept.
STARTS = 8
NAME_WORDS = 3
# The start of k-means follows the partitions, so their number doesn't depend on the session.
POINT_PARTITIONS = 8


def plain_words(text: Column) -> Column:
    """Distinct words of a text in order, without case and accents."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(fold_to_ascii(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))


def group_types(typed: DataFrame, groups: int = GROUPS) -> DataFrame:
    """(irregularidade, grupo, rotulo, total_procedentes) for every irregularity type.

    Types with the same telling words are one point for k-means over weighted
    words, so they share a group.  The points are dealt and sorted in one fixed
    way, which makes the groups repeat from run to run.  A group is named by its most typical words.
    """
    types = (typed.where("irregularidade != ''").groupBy("irregularidade").agg(F.sum("qtd_procedentes").alias("total_procedentes"))
             .withColumn("todas", plain_words(F.col("irregularidade"))).checkpoint())
    most = types.count() * COMMON_SHARE
    telling = types.select("irregularidade", F.explode("todas").alias("palavra"))
    rare = telling.groupBy("palavra").count().where(F.col("count") <= most).select("palavra")
    worded = (types.join(telling.join(rare, "palavra").groupBy("irregularidade")
                         .agg(F.array_sort(F.collect_list("palavra")).alias("palavras")), "irregularidade", "left")
              .withColumn("palavras", F.coalesce("palavras", F.array().cast("array<string>"))).checkpoint())
    points = worded.select("palavras").distinct()
    points = points.repartition(POINT_PARTITIONS, "palavras").sortWithinPartitions("palavras").checkpoint()
    # in word order, because a fitted vocabulary orders equally frequent words by chance
    vocabulary = [r.palavra for r in rare.orderBy("palavra").collect()]
    if points.isEmpty() or not vocabulary:
        placed = points.withColumn("prediction", F.lit(0))
    else:
        counted = CountVectorizerModel.from_vocabulary(vocabulary, "palavras", "n", binary=True).transform(points)
        weighed = IDF(inputCol="n", outputCol="w").fit(counted).transform(counted)
        placed = _tightest(Normalizer(inputCol="w", outputCol="features").transform(weighed).select("palavras", "features"), groups)
    grouped = worded.join(placed.select("palavras", (F.col("prediction") + 1).alias("grupo")), "palavras").checkpoint()
    return grouped.join(_names(grouped), "grupo").select("irregularidade", "grupo", "rotulo", "total_procedentes")


def _tightest(points: DataFrame, groups: int) -> DataFrame:
    """The clustering that uses most groups and, among those, lies closest to its centres."""
    models = [KMeans(k=groups, seed=seed, maxIter=40).fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(points)


def _names(grouped: DataFrame) -> DataFrame:
    """(grupo, rotulo): the words that are frequent in a group and rare outside."""
    words = grouped.select("grupo", F.explode("palavras").alias("palavra"))
    everywhere = words.groupBy("palavra").agg(F.count("*").alias("todas"))
    typical = (words.groupBy("grupo", "palavra").agg(F.count("*").alias("n")).join(everywhere, "palavra")
               .groupBy("grupo").agg(F.slice(F.sort_array(F.collect_list(
                   F.struct((F.col("n") * F.col("n") / F.col("todas")).alias("peso"), "palavra")), asc=False), 1, NAME_WORDS).alias("w")))
    text = F.array_join(F.transform("w", lambda w: w["palavra"]), ", ")
    return grouped.select("grupo").distinct().join(typical, "grupo", "left").select(
        "grupo", F.concat_ws(": ", F.concat(F.lit("Grupo "), "grupo"), text).alias("rotulo"))


def irregularity_topic_groups(spark: SparkSession, root: str) -> DataFrame:
    """Learns the eight macro categories, writes the mapping in a fresh folder and returns it."""
    out = work_folder(spark, "topics")
    write_table(group_types(silver.silver_bank_irregularities(spark, root)), out, "irregularity_topic_groups")
    return read_table(spark, out, "irregularity_topic_groups")
