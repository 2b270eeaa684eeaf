"""Idempotent micro-batch sinks on plain Parquet.

A stream's ``foreachBatch`` writes each output of micro-batch ``N`` to ``<table>/batch_id=N`` with
overwrite. A retried batch therefore replaces its own files instead of adding rows, and the
stream's checkpoint makes sure a committed batch is never run again, so a stop and restart gives
the same table as one uninterrupted run. Readers see every batch folder as one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes ``outputs[name](batch)`` below ``root/name``.

    ``transform`` runs once per batch; its result is cached while the outputs are written so the
    source is read once even when a batch feeds several tables.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = transform(batch) if transform else batch
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, select in outputs.items():
                select(parsed).write.mode("overwrite").parquet(f"{root}/{name}/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    return write


def run_available(stream: DataFrame, writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source needs, then stop."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write ``df`` so that it replaces the partitions it holds rows of and leaves all others alone."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: StructType, *partitions: StructField) -> DataFrame:
    """A partitioned table without its partition columns; empty when nothing was written yet."""
    try:
        df = spark.read.schema(StructType([*schema.fields, *partitions])).parquet(path)
    except Exception as err:  # the folder does not exist until the first batch is written
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.drop(*[p.name for p in partitions])


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All batches of one sink table, without the batch column; empty when nothing was written."""
    return read_partitions(spark, f"{root}/{name}", schema, StructField(BATCH_COLUMN, LongType()))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, with the schema taken from the files.

    A table stored as a single file is streamed from its folder with a file-name filter, since the
    file source watches folders.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
