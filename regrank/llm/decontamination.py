"""Finding benchmark items in documents by SimHash windows.

Every item is fingerprinted over its word shingles, and so is every window of
a document that is as long as the item.  A fingerprint is cut into blocks; two
fingerprints within the radius agree up to a few bits in at least one block, so
an index of each item's blocks with those bits flipped finds them all.  The
weighted similarity of the shingles then decides.

A window can only be similar to items of its size if most of its shingles occur
in some of them.  Windows without that many are skipped before fingerprinting,
which loses nothing.  Everything is an expression on DataFrames.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import broadcast_if_small, let, number_rows, whole_text
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints of shingle sets with similarity 0.8 differ in 10 of 64 bits on
# average and in over 23 practically never.
RADIUS = 23
BLOCK_BITS = 8


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of the text's runs of ``width`` words, in order; words are letters and digits, without case."""
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    return let(words, lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(width)])))
        .otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: Column) -> Column:
    """Fingerprint of an array of hashes: a bit is set if over half of them set it."""
    def pair(k: int) -> Column:
        """Bits k and k + 32, counted in the two halves of one sum."""
        ones = F.aggregate(hashes, F.lit(0).cast("long"),
                           lambda s, h: s + F.shiftrightunsigned(h, k).bitwiseAND(F.lit((1 << 32) | 1)))
        low, high = [F.lit(b if b < 1 << 63 else b - (1 << 64)).cast("long") for b in (1 << k, 1 << (k + 32))]
        none = F.lit(0).cast("long")
        return let(ones, lambda n: F.when(2 * n.bitwiseAND(F.lit((1 << 32) - 1)) > F.size(hashes), low).otherwise(none)
                   .bitwiseOR(F.when(2 * F.shiftrightunsigned(n, 32) > F.size(hashes), high).otherwise(none)))
    return reduce(Column.bitwiseOR, map(pair, range(32)))


def numbered_repeats(hashes: Column) -> Column:
    """The hashes made distinct by counting repeats, so that set operations weigh each by its count.

    Only a hash equal to the one before it is looked up, so texts with few repeats take linear time.
    """
    return let(F.sort_array(hashes), lambda s: F.transform(
        s, lambda h, i: F.xxhash64(h, F.when((i > 0) & (F.get(s, i - 1) == h), i - F.array_position(s, h).cast("int")).otherwise(-1))))


def _blocks(fingerprint: Column) -> Column:
    return F.array(*[F.shiftrightunsigned(fingerprint, b).bitwiseAND((1 << BLOCK_BITS) - 1)
                     for b in range(0, 64, BLOCK_BITS)])


def within_radius(windows: DataFrame, items: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every pair of equal size whose fingerprints differ in at most ``radius`` bits.

    ``windows`` has window, size and fp; ``items`` has item_id, size and fp.
    Returns window and item_id, once each.
    """
    spare = radius // (64 // BLOCK_BITS)  # one block differs in no more bits than this
    flips = [sum(1 << b for b in chosen) for n in range(spare + 1) for chosen in combinations(range(BLOCK_BITS), n)]
    index = (items.select("item_id", "size", F.col("fp").alias("item_fp"), F.posexplode(_blocks(F.col("fp"))).alias("block", "value"))
             .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
             .select("item_id", "size", "item_fp", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    asked = windows.select("window", "size", "fp", F.posexplode(_blocks(F.col("fp"))).alias("block", "value"))
    return (asked.join(broadcast_if_small(index), ["size", "block", "value"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
            .select("window", "item_id").distinct())


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
               radius: int = RADIUS) -> DataFrame:
    """(row, item_id, similarity, word) for each item that a document contains.

    ``row`` numbers the rows of ``docs`` as :func:`number_rows` does;
    ``docs`` is read twice and must keep its order, as a stored table does.  A
    document contains an item if a window of the item's length, or what the
    document's end leaves of it, has the wanted weighted Jaccard similarity;
    ``word`` is where the best one starts.  Null and empty texts, and items of
    fewer words than a shingle, match nothing; items that repeat a text are
    each found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = benchmark.select("item_id", shingle_hashes(whole_text()).alias("hashes")).where(F.size("hashes") > 0)
    items = hashed.select("item_id", "hashes", F.size("hashes").alias("size")).checkpoint()
    numbered = number_rows(docs.select(whole_text().alias("text")))

    # shingles that occur in items, with those items' sizes
    known = items.select("size", F.explode("hashes").alias("hash")).distinct()
    spots = (numbered.select("row", shingle_hashes(F.col("text")).alias("hashes"))
             .select("row", F.size("hashes").alias("n"), F.posexplode("hashes").alias("at", "hash"))
             .join(broadcast_if_small(known), "hash")
             .groupBy("row", "size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list("at")).alias("at")))
    # sets of a and b shingles are similar only if they share at least this part of a + b
    part = similarity / (1 + similarity)

    def enough(p: Column, i: Column) -> Column:
        length = F.least(F.col("size"), F.col("n") - p)
        needed = F.greatest(F.ceil((F.col("size") + length) * part - 1e-9), F.lit(1)).cast("int")
        return F.coalesce(F.get("at", i + needed - 1) < p + F.col("size"), F.lit(False))
    starts = (spots.select("row", "size", F.explode(F.filter("at", enough)).alias("start"))
              .groupBy("row").agg(F.collect_list(F.struct("size", "start")).alias("windows")).checkpoint())

    windows = (numbered.join(broadcast_if_small(starts), "row")
               .select("row", shingle_hashes(F.col("text")).alias("hashes"), "windows")
               .select("row", "hashes", F.explode("windows").alias("w"))
               .select("row", "w.size", "w.start", F.slice("hashes", F.col("w.start") + 1, F.col("w.size")).alias("hashes"))
               .select(F.struct("row", "start", "size").alias("window"), "size", "hashes").checkpoint())
    printed = windows.select("window", "size", simhash(F.col("hashes")).alias("fp"))
    pairs = within_radius(printed, items.select("item_id", "size", simhash(F.col("hashes")).alias("fp")), radius)
    held = broadcast_if_small(items.select("item_id", numbered_repeats(F.col("hashes")).alias("wanted")))
    common = F.size(F.array_intersect("found", "wanted"))
    scored = (pairs.join(windows.select("window", numbered_repeats(F.col("hashes")).alias("found")), "window")
              .join(held, "item_id")
              .select("window.row", "item_id", (F.col("window.start")).alias("word"),
                      (common / (F.size("found") + F.size("wanted") - common)).alias("similarity"))
              .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("word")).alias("back")))
    return scored.groupBy("row", "item_id").agg(best.alias("best")).select(
        "row", "item_id", "best.similarity", (-F.col("best.back")).alias("word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = find_items(docs, benchmark).select("row").distinct().withColumnRenamed("row", "__row").checkpoint()
    return (number_rows(docs, "__row")
            .join(broadcast_if_small(found), "__row", "left_anti").drop("__row"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and the word where it starts."""
    docs = read_table(spark, root, "documents")
    found = find_items(docs.select("text"), read_table(spark, root, "benchmark")).checkpoint()
    return (number_rows(docs.select("doc_id")).join(broadcast_if_small(found), "row")
            .select("doc_id", "item_id", "similarity", "word"))
