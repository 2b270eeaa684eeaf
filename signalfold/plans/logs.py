"""Application log exploration: newest records, volume over time, and attribute enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.session import run_folder
from signalfold.sources import term_index
from signalfold.sources.io import merge_sources
from signalfold.sources.tables import read_table, within

# Labels added to every record by the collector unless the record already has the key.
DEFAULT_LOG_LABELS = {"host.name": "collector-1", "env": "prod"}


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw OpenTelemetry log records."""
    return read_table(spark, data_dir, "log_records")


def _search(df: DataFrame, search: str) -> DataFrame:
    """``body LIKE '%search%'`` (case-sensitive; ``%`` and ``_`` in ``search`` act as wildcards)."""
    return df.where(F.col("body").like(f"%{search}%")) if search else df


def log_explorer(spark: SparkSession, data_dir: str, search: str = "", start=None, end=None, k: int = 500) -> DataFrame:
    """The ``k`` newest log records (optionally matching ``search``) with container fields lifted from attributes."""
    logs = within(_search(log_records(spark, data_dir), search), "timestamp", start, end)

    def a(name: str):
        return F.try_element_at(F.col("log_attributes"), F.lit(name))

    rows = logs.select(
        "timestamp", "body", F.col("severity_text").alias("level"),
        a("container_name").alias("container_name"), a("container_id").alias("container_id"),
        a("source").alias("source"), a("fluent.tag").alias("fluent_tag"),
    )
    return rows.orderBy(F.col("timestamp").desc(), F.col("body").asc(), F.col("container_id").asc()).limit(k)


def log_volume(spark: SparkSession, data_dir: str, search: str = "") -> DataFrame:
    """Records per 30 s and records containing ``ERROR`` (exact case) per minute, in one pass."""
    logs = _search(log_records(spark, data_dir), search).select("timestamp", "body")
    tagged = logs.select(
        F.explode(
            F.array(
                F.struct(F.lit("logs").alias("kind"), bucket("timestamp", 30).alias("time_window")),
                F.when(F.col("body").contains("ERROR"),
                       F.struct(F.lit("errors").alias("kind"), bucket("timestamp", 60).alias("time_window"))),
            )
        ).alias("w")
    ).where(F.col("w").isNotNull())
    return tagged.groupBy("w.kind", "w.time_window").agg(F.count(F.lit(1)).alias("count"))


def insert_attributes(attributes, values: dict[str, str]):
    """``attributes`` plus every entry of ``values`` whose key it lacks; existing keys keep their value."""
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    if not values:
        return attrs
    new = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    missing = F.map_filter(new, lambda k, _: ~F.map_contains_key(attrs, k))
    return F.map_concat(attrs, missing)


def insert_log_attributes(spark: SparkSession, data_dir: str, values: dict[str, str] | None = None) -> DataFrame:
    """Log records with constant labels added to their attributes where the key is absent."""
    values = DEFAULT_LOG_LABELS if values is None else values
    logs = log_records(spark, data_dir)
    return logs.select(
        "timestamp", "trace_id", "span_id", "severity_text", "body",
        insert_attributes("log_attributes", values).alias("log_attributes"),
    )


# The same reports as DuckDB SQL, used to check them; tables are registered as views by name.
LOG_VOLUME_SQL = """
SELECT 'logs' AS kind, time_bucket(INTERVAL 30 second, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time_window,
       count(*) AS count FROM log_records GROUP BY 1, 2
UNION ALL
SELECT 'errors', date_trunc('minute', timestamp), count(*) FROM log_records WHERE contains(body, 'ERROR') GROUP BY 1, 2
"""

LOG_EXPLORER_SQL = """
SELECT timestamp, body, severity_text AS level, log_attributes['container_name'] AS container_name,
       log_attributes['container_id'] AS container_id, log_attributes['source'] AS source,
       log_attributes['fluent.tag'] AS fluent_tag
FROM log_records ORDER BY timestamp DESC, body, container_id LIMIT 500
"""


# Stored logs: the column with the text, and the time that dates a row.
LOG_TEXTS = {"access_lines": ("line", "received_at"), "server_logs": ("message", "ingest_time"), "log_records": ("body", "timestamp")}


def log_term_index(spark: SparkSession, data_dir: str, root: str | None = None, batch: int = 0) -> DataFrame:
    """Store all logs with a word index, and sum the index up: for each source, day and term how many rows have it, and from when to when.

    With the same ``root``, further batches add to the store, and :func:`signalfold.sources.term_index.find_logs` searches it.
    """
    root = root or run_folder(spark, "log_terms")
    texts = [
        read_table(spark, data_dir, source).select(F.lit(source).alias("source"), F.col(time).alias("time"), F.col(text).alias("text"))
        for source, (text, time) in LOG_TEXTS.items()
    ]
    term_index.store_logs(merge_sources(*texts), root, batch)
    return term_index.read_terms(spark, root).groupBy("source", "day", "term").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
