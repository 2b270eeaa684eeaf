"""Reading raw inputs and writing telemetry tables.

Tables are Parquet folders partitioned by day and clustered inside each file by their tags and
time, so day filters prune folders and tag filters skip row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.sources import logs


def read_log_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per log line (column ``value``), from the start of each file.

    As a stream, new files are picked up as they land; files are not tailed, so rotate them in.
    """
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_topic(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """A message topic as a stream of ``(value text, topic, partition, offset, timestamp)``.

    Needs the Kafka connector on the classpath; the stream jobs here read the same columns from files.
    """
    raw = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
        .option("startingOffsets", starting).load()
    )
    return raw.select(F.col("value").cast("string").alias("line"), "topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("log_offset"), F.col("timestamp").alias("received_at"))


def read_foreign_table(spark: SparkSession, url: str, table: str, schema: str | None = None,
                       partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                       partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """A remote relational table read in ``partitions`` ranges of ``partition_column``.

    ``schema`` is a ``customSchema`` (e.g. ``"id BIGINT, host STRING"``); filters and projections on
    the result are pushed to the remote side by the JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if schema:
        reader = reader.option("customSchema", schema)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def bulk_documents(lines: DataFrame, line_col: str = "value", field: str = "message") -> DataFrame:
    """The ``field`` of each document of a bulk-index body (action lines such as ``{"index":…}`` dropped)."""
    doc = F.col(line_col)
    is_action = doc.rlike('^\\s*\\{\\s*"(index|create|update|delete)"\\s*:')
    return lines.where(~is_action).select(logs.bulk_message(lines, line_col, field).alias("line")).where(F.col("line").isNotNull())


def ingest_bulk_documents(lines: DataFrame, line_col: str = "value", field: str = "message") -> tuple[DataFrame, DataFrame]:
    """Bulk documents through the bulk-log preset: ``(accepted, rejected)``."""
    parsed = logs.parse_bulk_log(bulk_documents(lines, line_col, field))
    return logs.split_rejects(parsed, logs.BULK_LOG_COLUMNS, ["raw_line"])


def write_append(df: DataFrame, path: str, ts: str, tags: Sequence[str] = ()) -> None:
    """Append every row, partitioned by day and clustered by ``tags`` then time inside each day.

    Rows are range-partitioned on (day, tags, time): files hold contiguous tag ranges (so tag filters
    skip row groups) and a hot tag is split over several tasks by time instead of landing in one.
    """
    out = df.withColumn("day", F.to_date(F.col(ts)))
    (out.repartitionByRange("day", *tags, ts).sortWithinPartitions(*tags, ts)
     .write.mode("append").partitionBy("day").parquet(path))


def upsert_by_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """One row per key: the highest ``seq`` wins; null keys compare equal (a combinable ``max_by``)."""
    values = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(seq)).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def evolve_schema(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns that only some inputs have are added as nulls elsewhere."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def merge_sources(*dfs: DataFrame) -> DataFrame:
    """Several inputs into one sink (same columns)."""
    return reduce(DataFrame.unionByName, dfs)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table was written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # a table that was never written has no folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def upsert_days(spark: SparkSession, rows: DataFrame, path: str, merge, ts: str, staging: str) -> None:
    """Merge ``rows`` into the day-partitioned table at ``path``, rewriting only the days they touch.

    ``rows`` have the table's columns (without ``day``). ``merge`` turns stored plus new rows into one
    row per key (for example :func:`signalfold.sources.samples.latest_write`); it must be idempotent,
    so a rerun with the same input leaves the table unchanged. The merged days are first written to ``staging`` (a
    folder of this run) and copied from there with dynamic partition overwrite, so the table is never
    read and overwritten by the same job. Days not touched keep their files.
    """
    new = rows.withColumn("day", F.to_date(F.col(ts)))
    days = [r["day"] for r in new.select("day").distinct().collect()]  # one row per day: bounded by the time span
    if not days:
        return
    if table_exists(spark, path):
        stored = spark.read.parquet(path).where(F.col("day").isin(*days)).drop("day")
        merged = merge(stored.unionByName(rows, allowMissingColumns=True))
    else:
        merged = merge(rows)
    merged.withColumn("day", F.to_date(F.col(ts))).write.mode("overwrite").partitionBy("day").parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.repartitionByRange("day", ts).sortWithinPartitions(ts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def declare_table(spark: SparkSession, name: str, path: str, lifetime: str | None = None,
                  cluster_by: Sequence[str] = ()) -> None:
    """Register a day-partitioned Parquet table in the session catalog with its lifetime and
    clustering keys as table properties (kept by the metastore when one is configured)."""
    props = {}
    if lifetime:
        props["signalfold.lifetime"] = lifetime
    if cluster_by:
        props["signalfold.cluster_by"] = ",".join(cluster_by)
    tbl = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'" + (f" TBLPROPERTIES ({tbl})" if tbl else ""))


def table_lifetime(spark: SparkSession, name: str) -> str | None:
    """The lifetime declared for a catalog table, e.g. ``30 days``."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return props.get("signalfold.lifetime")


def expire_days(spark: SparkSession, table: str, ts: str, cutoff, staging: str) -> list:
    """Enforce a lifetime on a day-partitioned catalog table: rows with ``ts < cutoff`` go.

    Days wholly before the cutoff are overwritten with no rows (Spark drops their files); the day
    holding the cutoff is rewritten with its surviving rows, staged first in ``staging`` (a folder of
    this run) because a table cannot be overwritten from itself. Later days are not touched, so a
    second run with the same cutoff changes nothing. Returns the days that were changed.
    """
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    stored = spark.table(table)
    data_cols = [c for c in stored.columns if c != "day"]
    boundary = cutoff.date()
    finer = "".join(f", {c.name}" for c in spark.catalog.listColumns(table) if c.isPartition and c.name != "day")  # partitions within a day
    days = sorted(r["day"] for r in stored.select("day").distinct().where(F.col("day") <= F.lit(boundary)).collect())
    empty = spark.createDataFrame([], stored.select(*data_cols).schema)
    empty.createOrReplaceTempView("_expired_day_rows")
    changed = []
    for day in days:
        if day < boundary:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day = DATE'{day}'{finer}) SELECT * FROM _expired_day_rows")
            changed.append(day)
    if boundary in days:
        day_rows = stored.where(F.col("day") == F.lit(boundary))
        if day_rows.where(F.col(ts) < F.lit(cutoff)).limit(1).count() > 0:
            day_rows.where(F.col(ts) >= F.lit(cutoff)).select(*data_cols).write.mode("overwrite").parquet(staging)
            spark.read.parquet(staging).createOrReplaceTempView("_kept_day_rows")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day = DATE'{boundary}'{finer}) SELECT * FROM _kept_day_rows")
            changed.append(boundary)
    spark.catalog.refreshTable(table)
    return changed


def expire_stored(spark: SparkSession, path: str, ts: str, cutoff, lifetime: str, staging: str) -> DataFrame:
    """:func:`expire_days` for the day-partitioned table at ``path``, and the table as it then is.

    The catalog entry lasts for this run only; dropping it leaves the files, which lie outside the warehouse.
    """
    name, schema = f"expiring_{uuid.uuid4().hex}", spark.read.parquet(path).schema
    declare_table(spark, name, path, lifetime=lifetime)
    try:
        expire_days(spark, name, ts, cutoff, staging)
    finally:
        spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(schema).parquet(path)
