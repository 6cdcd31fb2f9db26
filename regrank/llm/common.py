"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by the six ASCII blanks: space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

# Tables up to this many bytes are broadcast; larger ones are joined by shuffling.
BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows, measured as JSON, fit ``max_bytes``."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def number_rows(df: DataFrame, out: str = "row") -> DataFrame:
    """``df`` with a number per row that a stored table repeats whenever it is read again.

    The numbers follow how Spark splits the files, which it derives from the
    cores present at each read unless ``spark.sql.files.minPartitionNum`` is
    set.  It is set here where it is not, so that executors may come and go.
    """
    conf, least = df.sparkSession.conf, "spark.sql.files.minPartitionNum"
    if conf.get(least, None) is None:
        conf.set(least, str(df.sparkSession.sparkContext.defaultParallelism))
    return df.withColumn(out, F.monotonically_increasing_id())


def by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch that hold up to ``most`` bytes of ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).tolist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))
