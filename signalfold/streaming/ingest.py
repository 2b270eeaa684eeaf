"""Stream ingest jobs: raw topic rows → typed append tables plus a quarantine table.

The parse is the same projection the batch presets use; only the driving loop differs. Each run
resumes from its checkpoint, so stopping and restarting neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.sources import logs
from signalfold.sources.tables import table_path
from signalfold.streaming.sinks import batch_writer, read_batches, run_available, stream_table

ACCESS_LOG_TABLE = "access_log"
ACCESS_LOG_REJECTS = "access_log_rejects"
ACCESS_SOURCE_COLUMNS = ["topic_partition", "log_offset", "received_at"]


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(logs.REJECT_COLUMN).isNull()).select(*logs.ACCESS_LOG_COLUMNS)


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(logs.REJECT_COLUMN).isNotNull()).select(
        *ACCESS_SOURCE_COLUMNS, "raw_line", logs.REJECT_COLUMN
    )


def ingest_access_log(spark: SparkSession, source: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Run the access-log stream from the earliest offset until caught up.

    Accepted lines are appended to ``root/access_log``; the others, with their raw text and a reason,
    to ``root/access_log_rejects``. Redelivered copies stay, as the source is at-least-once.
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    writer = batch_writer(
        {ACCESS_LOG_TABLE: _accepted, ACCESS_LOG_REJECTS: _rejected},
        root,
        transform=lambda batch: logs.parse_access_log(batch, keep=ACCESS_SOURCE_COLUMNS),
    )
    run_available(stream, writer, checkpoint)


def read_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The access_log table written below ``root``."""
    schema = _accepted(logs.parse_access_log(spark.createDataFrame([], "line string"))).schema
    return read_batches(spark, root, ACCESS_LOG_TABLE, schema)


def read_access_rejects(spark: SparkSession, root: str, source_schema) -> DataFrame:
    """The quarantined access lines written below ``root``."""
    empty = spark.createDataFrame([], source_schema)
    schema = _rejected(logs.parse_access_log(empty, keep=ACCESS_SOURCE_COLUMNS)).schema
    return read_batches(spark, root, ACCESS_LOG_REJECTS, schema)


def access_lines_source(data_dir: str) -> str:
    """Where the access-log topic rows live inside ``data_dir``."""
    return table_path(data_dir, "access_lines")
