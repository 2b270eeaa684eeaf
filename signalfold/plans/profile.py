"""A profile of every raw table: rows, columns and the extent of its time column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.sources.tables import read_table

# Each raw table's time column and how to read it as a timestamp.
TIME_COLUMNS = {
    "access_lines": ("received_at", "timestamp"),
    "server_logs": ("ingest_time", "timestamp"),
    "edge_requests": ("ts_ns", "epoch_ns"),
    "trace_spans": ("timestamp", "timestamp"),
    "log_records": ("timestamp", "timestamp"),
    "metric_points": ("ts", "timestamp"),
    "game_posts": ("received_at", "timestamp"),
    "flight_states": ("response_time", "epoch_s"),
    "departures": ("first_seen", "epoch_s"),
    "key_events": ("ts", "timestamp"),
    "lp_lines": ("received_at", "timestamp"),
    "vehicle_snapshots": ("ts", "timestamp"),
}


def _as_time(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "epoch_ns":
        return F.timestamp_micros(F.call_function("div", c.cast("long"), F.lit(1000)))
    if kind == "epoch_s":
        return F.timestamp_seconds(c.cast("long"))
    return c.cast("timestamp")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw table; each is one scan of a single column (column pruning keeps it cheap)."""
    parts = []
    for table, (column, kind) in TIME_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        t = _as_time(column, kind)
        parts.append(df.select(t.alias("_t")).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(column).alias("time_column"),
            F.min("_t").alias("min_time"),
            F.max("_t").alias("max_time"),
        ))
    return reduce(DataFrame.unionByName, parts)
