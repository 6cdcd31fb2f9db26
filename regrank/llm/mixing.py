"""Mixing sources to target weights.

Words are summed per source, each source gets a target, and its repetition
rate is target over size.  Every document is then taken ``floor(rate)`` times,
plus once more with a probability equal to the rate's fraction, decided by a
hash of the document, so that a rerun takes the same copies.

Independent draws would leave a source of few, long documents far from its
target.  So a source's documents are drawn in the order of their hashes until
the words that are still missing are found; the hash at which that happens lies
about at the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regrank.llm.common import WORD, broadcast_if_small, whole_text
from regrank.operators.ranking import global_positions
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

# Weights dealt to the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
# No source is repeated more often than this.
MOST_REPEATS = 3
# Hashes are told apart to one in this many; a source is off its target by no
# more than the words of one such share, in small sources one document.
DRAWS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The sizes' total is shared by weight.  A target stops at ``most`` times its
    source's size; what is left over is shared among the other sources by
    weight, again until no target is above its bound.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    dealt = F.array(*[F.lit(w) for w in weights])
    weighed = (global_positions(per_source, [F.col("source").asc_nulls_last()], "place")
               .select("source", "source_size",
                       F.get(dealt, (F.col("place") % len(weights)).cast("int")).alias("weight"))
               .checkpoint())
    # All targets are min(bound, level * weight) for one level.  Each pass puts
    # more sources at their bound and raises the level for the rest.
    bound = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        at_bound = bound <= F.col("weight") * F.lit(level)
        total, taken, free, n = weighed.agg(
            F.sum("source_size"), F.sum(F.when(at_bound, bound)), F.sum(F.when(~at_bound, F.col("weight"))),
            F.count(F.when(at_bound, 1))).first()
        if n == full or not free:
            break
        level, full = (total - (taken or 0)) / free, n
    target = F.least(bound.cast("double"), F.col("weight") * F.lit(level))
    return weighed.select("source", "source_size", target.alias("target"))


def _draw_limits(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``limit``: draws below it give a document one more copy.

    ``cells`` holds the words of each source by draw.
    """
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    wanted = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    off = (cells.withColumn("so_far", so_far).join(broadcast_if_small(targets.withColumnRenamed("source", "__source")),
                                                   F.col("source").eqNullSafe(F.col("__source")))
           .withColumn("wanted", F.when(F.col("source_size") > 0, wanted).otherwise(0.0)))
    nearest = F.min(F.struct(F.abs(F.col("so_far") - F.col("wanted")).alias("off"), (F.col("draw") + 1).alias("limit")))
    chosen = off.groupBy("source").agg(nearest.alias("nearest"), *[F.first(c).alias(c) for c in ("source_size", "target", "wanted")])
    limit = F.when(F.col("nearest.off") < F.col("wanted"), F.col("nearest.limit")).otherwise(0)
    return chosen.select("source", "source_size", "target", limit.alias("limit"))


def plan_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix takes the document).

    Needs doc_id, text and source; columns of the new names are replaced.  A
    null text has size 0; a null source is a source of its own; a source
    without words has rate 0.  Rows that repeat an id and a text are taken alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 48)
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(whole_text()))
    cells = sized.groupBy("source", draw.alias("draw")).agg(F.sum("size").alias("size")).checkpoint()
    limits = _draw_limits(cells, source_targets(cells)).withColumnRenamed("source", "__source")
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    copies = F.least(rate + (draw < F.col("limit")).cast("long"), F.lit(MOST_REPEATS).cast("long"))
    return (sized.join(broadcast_if_small(limits), F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("copies", copies).drop("__source", "limit"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as many times as it is taken, with the columns of ``docs``."""
    planned = plan_copies(docs, seed).where("copies > 0")
    repeated = planned.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words, its source's words and target, and the words the mix takes from it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return plan_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
