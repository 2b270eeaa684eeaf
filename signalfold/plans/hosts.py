"""Host and device metrics landed from export files and vehicle snapshots."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from signalfold.session import run_folder
from signalfold.sources import line_protocol as lp
from signalfold.sources.tables import read_table

# Snapshot structs whose numeric fields become gauges, and the metric-name prefix of each.
VEHICLE_GAUGE_GROUPS = {"charge_state": "ChargeState", "drive_state": "DriveState"}


def import_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-protocol export lines → one row per field of each kept point (rejects: :func:`line_protocol_rejects`)."""
    return lp.import_points(read_table(spark, data_dir, "lp_lines")).select(*lp.POINT_COLUMNS)


def line_protocol_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that do not parse, with file, line number and reason."""
    return lp.rejects(lp.parse_lines(read_table(spark, data_dir, "lp_lines")))


def _stored_names(columns: list) -> dict[tuple[str, str], str]:
    """A column name for each (role, name): ``tag_host``, ``field_usage``, … numbered where names differ in case only."""
    names, taken = {}, set()
    for role, name in sorted((c["role"], c["name"]) for c in columns):
        base = stored = name if role == "time" else f"{role}_{name}"
        number = 2
        while stored.lower() in taken:
            stored, number = f"{base}_{number}", number + 1
        taken.add(stored.lower())
        names[role, name] = stored
    return names


def _describe(table: DataFrame, measurement: str, columns: list, stored: dict[tuple[str, str], str]) -> DataFrame:
    """One row for each column of a measurement's table: type, rows, filled rows and, for numbers, extremes."""
    entries = []
    for c in columns:
        value = F.col("`" + stored[c["role"], c["name"]].replace("`", "``") + "`")
        number = value.cast("double") if c["column_type"] in ("bigint", "double") else F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(c["role"]).alias("role"), F.lit(c["name"]).alias("column_name"), F.lit(c["column_type"]).alias("column_type"),
            F.count(F.lit(1)).alias("row_count"), F.count(value).alias("filled_count"),
            F.min(number).alias("min_value"), F.max(number).alias("max_value")))
    return table.agg(F.array(*entries).alias("columns")).select(F.lit(measurement).alias("measurement"), F.inline("columns"))


def import_measurement_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one wide table per measurement (a column per tag and typed field, and ``ts``) and describe the tables as read back.

    Points are first stored by measurement, so each table reads its own only. What comes to the driver is one row per column.
    """
    root = root or run_folder(spark, "measurements")
    readable = F.substring(F.regexp_replace("measurement", "[^A-Za-z0-9_]", "_"), 1, 60)
    folder = F.concat(readable, F.lit("-"), F.substring(F.sha2("measurement", 256), 1, 16))
    points = lp.kept_points(read_table(spark, data_dir, "lp_lines")).withColumn("folder", folder)
    points.write.mode("overwrite").partitionBy("folder").parquet(f"{root}/points")
    points = spark.read.schema(points.schema).parquet(f"{root}/points")
    tables = defaultdict(list)
    for c in lp.measurement_columns(points, "folder").collect():
        tables[c["folder"], c["measurement"]].append(c)
    described = spark.createDataFrame([], "measurement string, role string, column_name string, column_type string, row_count bigint, "
                                          "filled_count bigint, min_value double, max_value double")
    for (folder, measurement), columns in sorted(tables.items()):
        stored = _stored_names(columns)
        mine = points.where(F.col("folder") == folder).select("ts", "tags", F.map_from_arrays("_field_keys", "_field_values").alias("fields"))
        values = {
            "time": lambda c: F.col("ts"),
            "tag": lambda c: F.try_element_at("tags", F.lit(c["name"])),
            "field": lambda c: lp.field_value(F.try_element_at("fields", F.lit(c["name"])), c["column_type"]),
        }
        mine.select(*[values[c["role"]](c).alias(stored[c["role"], c["name"]]) for c in columns]).write.mode("overwrite").parquet(
            f"{root}/tables/{folder}")
        described = described.unionByName(_describe(spark.read.parquet(f"{root}/tables/{folder}"), measurement, columns, stored))
    return described


def points_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and boolean line-protocol fields as metric samples ``<measurement>_<field>``."""
    return lp.points_to_samples(import_line_protocol(spark, data_dir))


def vehicle_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gauge sample per numeric snapshot field that has a value; null fields emit nothing.

    The gauge list is every numeric field of the two state structs, read from the table schema.
    """
    snaps = read_table(spark, data_dir, "vehicle_snapshots")
    entries = []
    for group, prefix in VEHICLE_GAUGE_GROUPS.items():
        struct_type = snaps.schema[group].dataType
        assert isinstance(struct_type, StructType)
        for field in struct_type.fields:
            if isinstance(field.dataType, NumericType):
                entries.append(F.struct(
                    F.lit(f"{prefix}_{field.name}").alias("metric"),
                    F.col(group).getField(field.name).cast("double").alias("value"),
                ))
    rows = snaps.select("vehicle_id", "ts", F.explode(F.array(*entries)).alias("g"))
    return rows.where(F.col("g.value").isNotNull()).select("g.metric", "vehicle_id", "ts", "g.value")
