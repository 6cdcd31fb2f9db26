"""Institutions whose names may be misspellings of each other.

Two names at most two edits apart have a string in common that each yields when
up to two of its characters are deleted.  Names are joined on these strings, so
only names with such a common form are compared, and no close pair is missed.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regrank.functions.text import CONGLOMERATE_MARKER, spoken_words
from regrank.plans.entities import NAME_SOURCES, institution_name_clusters
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

MOST_EDITS = 2
# One edit is allowed for this many characters of the longer name.
PER_EDIT = 10


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """The name's words without conglomerate markers, case and accents."""
    return names.map(lambda n: None if n is None else " ".join(spoken_words(n.replace(CONGLOMERATE_MARKER, ""))))


def _shortened(forms: Column) -> Column:
    """Every string that lacks one character of one of ``forms``."""
    return F.array_distinct(F.flatten(F.transform(forms, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))))


def close_forms(forms: DataFrame) -> DataFrame:
    """(form_a, form_b, distancia) of all close pairs of distinct ``forms`` (forma), form_a < form_b."""
    # a partner may be longer by as many characters as there are edits
    edits = F.least(F.floor((F.length("forma") + MOST_EDITS) / PER_EDIT), F.lit(MOST_EDITS))
    itself = F.array("forma")
    once = _shortened(itself)
    keys = F.when(edits >= 2, F.concat(itself, once, _shortened(once))).when(edits == 1, F.concat(itself, once)).otherwise(itself)
    # A form has hundreds of keys, which size estimates leave out: Spark would make them in one task and broadcast them all.
    parts = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (forms.where("forma != ''").repartition(parts).select("forma", F.explode(F.array_distinct(F.transform(keys, lambda k: F.xxhash64(k)))).alias("chave"))
             .hint("merge"))
    pairs = (keyed.withColumnRenamed("forma", "form_a").join(keyed.withColumnRenamed("forma", "form_b"), "chave")
             .where("form_a < form_b").select("form_a", "form_b").distinct())
    allowed = F.least(F.floor(F.greatest(F.length("form_a"), F.length("form_b")) / PER_EDIT), F.lit(MOST_EDITS))
    return pairs.withColumn("distancia", F.levenshtein("form_a", "form_b")).where(F.col("distancia") <= allowed)


def suspects(clusters: DataFrame, with_tax_id: DataFrame) -> DataFrame:
    """Pairs of clusters with close names; ``with_tax_id`` lists the names (instituicao_financeira) that have one."""
    ensure_checkpoint_dir(clusters.sparkSession)
    named = clusters.select("cluster_id", F.col("instituicao_financeira").alias("nome"), plain_form("instituicao_financeira").alias("forma"))
    # of a cluster's names with the same form only the first can be reported
    held = named.groupBy("cluster_id", "forma").agg(F.min("nome").alias("nome")).where("forma != ''").checkpoint()
    forms = held.select("forma").distinct()
    near = close_forms(forms)
    both = (near.unionByName(near.select(F.col("form_b").alias("form_a"), F.col("form_a").alias("form_b"), "distancia"))
            .unionByName(forms.select(F.col("forma").alias("form_a"), F.col("forma").alias("form_b"), F.lit(0).alias("distancia"))))
    one = held.select(F.col("forma").alias("form_a"), F.col("cluster_id").alias("cluster_a"), F.col("nome").alias("nome_a"))
    other = held.select(F.col("forma").alias("form_b"), F.col("cluster_id").alias("cluster_b"), F.col("nome").alias("nome_b"))
    best = Window.partitionBy("cluster_a", "cluster_b").orderBy("distancia", "nome_a", "nome_b")
    pairs = (both.join(one, "form_a").join(other, "form_b").where("cluster_a < cluster_b")
             .withColumn("n", F.row_number().over(best)).where("n = 1"))
    taxed = (clusters.join(with_tax_id.distinct(), "instituicao_financeira").select("cluster_id").distinct()
             .withColumn("tem", F.lit(True)))
    for side in ("a", "b"):
        pairs = pairs.join(taxed.select(F.col("cluster_id").alias(f"cluster_{side}"), F.col("tem").alias(f"tem_{side}")), f"cluster_{side}", "left")
    return pairs.select("cluster_a", "cluster_b", "nome_a", "nome_b", "distancia",
                        F.coalesce(F.col("tem_a") & F.col("tem_b"), F.lit(False)).alias("cnpj_distinto"))


def institution_name_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of institutions in the complaint, ombudsman and irregularity data with almost the same name."""
    taxed = reduce(DataFrame.unionByName, [read_table(spark, root, t).where("trim(cnpj_if) != ''").select(
        F.trim("instituicao_financeira").alias("instituicao_financeira")).distinct() for t in NAME_SOURCES])
    return suspects(institution_name_clusters(spark, root), taxed)
