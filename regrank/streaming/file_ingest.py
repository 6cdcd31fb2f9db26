"""Continuous ingestion log of the download folder.

The listing of landed files (``path, file_name, length, modification_time,
content``) is read as a stream -- a ``binaryFile`` stream over the folder
itself, or a stream of listing rows landed as Parquet.  Each micro-batch is
classified and its log rows are written to the log table partitioned by
batch id with dynamic partition overwrite, so a batch replayed after a
crash replaces its own output instead of adding to it.  The checkpoint
records which input files each batch took, so a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regrank.sources import files

BATCH_COL = "_lote"


def log_batch(batch: DataFrame, batch_id: int, log_path: str, run_started: str) -> None:
    """Writes the log rows of one micro-batch (idempotent per batch id)."""
    rows = files.ingestion_log_of(files.classify(batch), run_started).withColumn(BATCH_COL, F.lit(batch_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(log_path))


def start_file_log_stream(listing: DataFrame, log_path: str, checkpoint_path: str, run_started: str,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the log stream over a streaming listing of landed files."""
    writer = (listing.writeStream
              .foreachBatch(lambda df, bid: log_batch(df, bid, log_path, run_started))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def folder_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the files landing in ``folder`` (recursively), oldest first."""
    return (spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(folder)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "length",
                    F.col("modificationTime").alias("modification_time"),
                    "content"))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The ingestion log written by the stream."""
    return spark.read.parquet(log_path).select(*[f.name for f in files.LOG_SCHEMA.fields])
