"""Ingest jobs with their stored tables: each adds one batch, keeps what it rejects beside it, and returns the table as read back.

Without ``root`` a run gets a fresh folder below ``spark.checkpoint.dir``; pass the same ``root`` and the next ``batch`` to add to a table. A batch that
is stored again replaces itself, so a retried job changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from signalfold.plans import access, edge, flights, hosts, keys, metrics
from signalfold.session import run_folder
from signalfold.sources import edge as edge_source
from signalfold.sources import logs
from signalfold.sources.io import declare_table
from signalfold.sources.tables import table_path
from signalfold.streaming.sinks import overwrite_partitions, read_batches


def _add(spark: SparkSession, rows: DataFrame, root: str, table: str, batch: int) -> DataFrame:
    rows.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch}")
    return read_batches(spark, root, table, rows.schema)


def _add_parsed(spark: SparkSession, parsed: DataFrame, columns: list[str], root: str | None, table: str, batch: int) -> DataFrame:
    """Accepted and rejected lines in one pass over the parse, as two partitions of the table; only accepted ones are returned."""
    root, rejected = root or run_folder(spark, table), F.col(logs.REJECT_COLUMN).isNotNull()
    rows = parsed.select(*columns, F.when(rejected, F.col("raw_line")).alias("raw_line"), logs.REJECT_COLUMN)
    overwrite_partitions(rows.select("*", F.lit(batch).alias("batch_id"), rejected.alias("rejected")), f"{root}/{table}", ["batch_id", "rejected"])
    stored = StructType([*rows.schema, StructField("batch_id", LongType()), StructField("rejected", BooleanType())])
    return spark.read.schema(stored).parquet(f"{root}/{table}").where("NOT rejected").select(*columns)


def rejected_lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The lines that a job rejected, with the reason and the batch they came in."""
    return spark.read.parquet(f"{root}/{table}").where("CAST(rejected AS boolean)").select("batch_id", "raw_line", logs.REJECT_COLUMN)


def ingest_proxy_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Proxy access lines through the proxy preset, added to ``proxy_log``."""
    return _add_parsed(spark, access.proxy_log(spark, data_dir), logs.PROXY_LOG_COLUMNS, root, "proxy_log", batch)


def ingest_server_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """The application's JSON log lines as typed rows, added to ``server_log``."""
    return _add_parsed(spark, access.server_log(spark, data_dir), logs.SERVER_LOG_COLUMNS, root, "server_log", batch)


def ingest_topic_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """All access lines through the topic-log preset, added to ``topic_log``."""
    return _add_parsed(spark, access.topic_log(spark, data_dir), logs.TOPIC_LOG_COLUMNS, root, "topic_log", batch)


def ingest_common_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Common-format lines through the common-log preset, added to ``common_log``; every line also goes to ``raw_common_log`` unchanged."""
    root = root or run_folder(spark, "common_log")
    _add(spark, access.raw_common_log(spark, data_dir), root, "raw_common_log", batch)
    return _add_parsed(spark, access.common_log(spark, data_dir), logs.COMMON_LOG_COLUMNS, root, "common_log", batch)


def ingest_bulk_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Bulk-indexed log documents through the bulk-log preset, added to ``bulk_log``."""
    return _add_parsed(spark, access.bulk_log(spark, data_dir), logs.BULK_LOG_COLUMNS, root, "bulk_log", batch)


def ingest_json_logs(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """JSON log lines with a column per key, added to ``json_log``."""
    return _add(spark, access.ingest_json_logs(spark, data_dir), root or run_folder(spark, "json_log"), "json_log", batch)


def merge_access_sources(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """The topic, common and bulk access logs under shared names, added to one ``access`` table."""
    return _add(spark, access.merge_access_sources(spark, data_dir), root or run_folder(spark, "access"), "access", batch)


def import_line_protocol(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Line-protocol export lines as points, added to ``points``; lines that don't parse go to ``rejected_points`` with their place and a reason."""
    root = root or run_folder(spark, "points")
    _add(spark, hosts.line_protocol_rejects(spark, data_dir), root, "rejected_points", batch)
    return _add(spark, hosts.import_line_protocol(spark, data_dir), root, "points", batch)


def points_to_samples(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Line-protocol points as metric samples, added to ``samples``."""
    return _add(spark, hosts.points_to_samples(spark, data_dir), root or run_folder(spark, "samples"), "samples", batch)


def upsert_metric_points(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The written samples merged into the keyed samples table by day; only days with new samples are rewritten."""
    return metrics.upsert_metric_points(spark, data_dir, f"{root or run_folder(spark, 'keyed_samples')}/samples")


def ingest_flight_states(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flight-state responses merged into the table of aircraft states, keyed by aircraft and time."""
    return flights.store_flight_states(spark, data_dir, f"{root or run_folder(spark, 'flight_states')}/states")


def key_chords(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Recorded key hits, added to ``key_hits``, a table with a lifetime of three months."""
    root = root or run_folder(spark, "key_hits")
    hits = _add(spark, keys.key_chords(spark, data_dir), root, "key_hits", batch)
    declare_table(spark, _catalog_name("key_hits", root), f"{root}/key_hits", keys.KEY_HITS_LIFETIME)
    return hits


def shape_edge_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Edge requests shaped as they stream in and added to ``edge_events``, a table clustered by location with a lifetime of 30 days."""
    root = root or run_folder(spark, "edge_events")
    edge.stream_edge_events(spark, table_path(data_dir, "edge_requests"), root, f"{root}/_checkpoint")
    events = edge.read_edge_events(spark, root)
    if not events.isEmpty():
        lifetime = f"{edge_source.EDGE_TTL.days} days"
        declare_table(spark, _catalog_name("edge_events", root), f"{root}/{edge.EDGE_EVENTS_TABLE}", lifetime, edge_source.EDGE_CLUSTER_KEYS)
    return events


def export_edge_line_protocol(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Shaped edge events as line-protocol text, written as text files."""
    lines = edge.export_edge_line_protocol(spark, data_dir)
    edge.write_line_protocol(lines, f"{root or run_folder(spark, 'edge_lines')}/lines")
    return lines


def _catalog_name(table: str, root: str) -> str:
    """A name in the session catalog that is the same for every run with ``root``."""
    return f"{table}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
