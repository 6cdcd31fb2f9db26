"""Typed bank complaints kept current from a stream of fetched responses.

Responses are parsed and typed like in the batch loader.  A streaming
aggregation keeps the latest row of every business key in Spark's state store,
so a later load wins even when its response arrives late, and a restart goes on
where the stream stopped.  Each micro-batch merges the keys that changed into
the typed table (see :mod:`regrank.plans.upsert`); replaying one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regrank.plans.silver import type_bank_complaints
from regrank.plans.upsert import KEY, ORDER_COL, merge_typed, ordering
from regrank.sources import api


def latest_rows(responses: DataFrame) -> DataFrame:
    """The latest typed row of every key, with its ordering values."""
    raw = api.bank_complaint_rows(responses)
    typed = type_bank_complaints(raw.withColumn(ORDER_COL, ordering(raw)), extra=(F.col(ORDER_COL),))
    values = [ORDER_COL, *[c for c in typed.columns if c not in (*KEY, ORDER_COL)]]
    best = typed.groupBy(*KEY).agg(F.max(F.struct(*values)).alias("best"))
    return best.select(*[c if c in KEY else F.col(f"best.{c}") for c in typed.columns])


def start_complaint_stream(responses: DataFrame, table_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    """Starts the merge stream over a streaming frame of fetched responses."""
    writer = (latest_rows(responses).writeStream.outputMode("update")
              .foreachBatch(lambda df, _bid: merge_typed(df.sparkSession, table_path, df))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
