"""Tables of JSON records without a declared schema: each top-level key is a typed column, and new keys add columns.

Every landing looks at the types of all its values first (an aggregate with one row per key), widens what the table already knows, and writes its
days under a schema version of their own if anything changed. Files of other days stay as they are: the reader casts older versions to
today's types, and columns that they lack are null.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.sources.io import evolve_schema, table_exists
from signalfold.streaming.sinks import overwrite_partitions, read_partitions

SCHEMA_LOG = "version int, key string, column string, type string, first_day date"
#: Types from narrow to wide; "void" is a key without any value yet. Two different types widen to the wider if both are numbers, else to text.
NUMBERS = ("bigint", "double")


@dataclass(frozen=True)
class JsonColumn:
    """One key of a table: its column, the type of all values so far and the first day that has it."""

    key: str
    column: str
    type: str
    first_day: date | None


def widened(types: list[str]) -> str:
    """The narrowest type that holds values of all ``types``."""
    known = set(types) - {"void"}
    if len(known) == 2 and known == set(NUMBERS):
        return "double"
    return next(iter(known)) if len(known) == 1 else "string" if known else "void"


def json_records(rows: DataFrame, text: str) -> DataFrame:
    """Each JSON object of a text column as ``record``, a map from its keys to their values, beside the other columns.

    An array gives its elements that are objects; text that is no JSON, or something else, gives none. If an object repeats a key, its last value
    counts, for which the session must allow repeated keys (see :func:`land_json`).
    """
    others = [c for c in rows.columns if c != text]
    # in brackets, text after a first whole value is an error like any other
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))), "$", "array<variant>")
    value = F.when(F.size(inside) == 1, inside[0])
    elements = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    each = rows.select(*others, F.explode(elements).alias("element"))
    return each.select(*others, F.try_variant_get("element", "$", "map<string,variant>").alias("record")).where(F.col("record").isNotNull())


def key_types(records: DataFrame) -> DataFrame:
    """For every key of ``records`` (``day``, ``record``): the kinds of its values and the first day that has it."""
    values = records.select("day", F.explode("record").alias("key", "value"))
    kind = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    name = (F.when(kind == "VOID", "void").when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "bigint")
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "double").otherwise("string"))
    return values.groupBy("key").agg(F.collect_set(name).alias("types"), F.min("day").alias("first_day"))


def schema_log(spark: SparkSession, path: str) -> dict[int, list[JsonColumn]]:
    """The columns of each schema version of a table, from the first to today's."""
    rows = read_partitions(spark, f"{path}/schemas", spark.createDataFrame([], SCHEMA_LOG).schema).collect()  # a row for each column
    versions: dict[int, list[JsonColumn]] = {}
    for r in sorted(rows, key=lambda r: (r.version, r.column)):
        versions.setdefault(r.version, []).append(JsonColumn(r.key, r.column, r.type, r.first_day))
    return versions


def _column_name(key: str, taken: set[str]) -> str:
    """The key itself, or with a number if another column has that name (names differ by more than case)."""
    name, number = key or "_", 1
    while name.lower() in taken:
        number += 1
        name = f"{key}_{number}"
    taken.add(name.lower())
    return name


def land_json(rows: DataFrame, path: str, text: str = "text", day: str = "day") -> None:
    """Land the JSON records of whole days in the table at ``path``; landing a day again replaces it, and other days keep their files."""
    spark = rows.sparkSession
    repeated_keys = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        records = json_records(rows.select(F.col(day).alias("day"), F.col(text).alias("text")), "text")
        versions = schema_log(spark, path)
        version = max(versions, default=0)
        known = {c.key: c for c in versions.get(version, [])}
        found = {r.key: r for r in key_types(records).collect()}  # one row for each key
        taken, columns = {"day", "version", *(c.column.lower() for c in known.values())}, dict(known)
        for key in sorted(found):
            old, new = known.get(key), found[key]
            column = old.column if old else _column_name(key, taken)
            first = min(d for d in (old and old.first_day, new.first_day) if d) if new.first_day or (old and old.first_day) else None
            columns[key] = JsonColumn(key, column, widened([*new.types, *([old.type] if old else [])]), first)
        if columns != known:
            version += 1
            log = [(version, c.key, c.column, c.type, c.first_day) for c in columns.values()]
            spark.createDataFrame(log, SCHEMA_LOG).coalesce(1).write.mode("overwrite").parquet(f"{path}/schemas/of={version}")
        typed = [F.try_variant_get(F.try_element_at("record", F.lit(c.key)), "$", _stored(c.type)).alias(c.column) for c in columns.values()]
        typed = typed or [F.lit(None).cast("string").alias("_")]  # a file needs a column, if only for empty objects
        overwrite_partitions(records.select(*typed, F.lit(version).alias("version"), "day"), f"{path}/records", ["day", "version"])
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeated_keys)


def _stored(kind: str) -> str:
    return "string" if kind == "void" else kind


def read_json_table(spark: SparkSession, path: str) -> DataFrame:
    """All records of the table at ``path`` with today's columns and types, and their ``day``.

    Each schema version is read with its own types and cast; of a day that was landed again, the newest version counts.
    """
    versions = schema_log(spark, path)
    if not table_exists(spark, f"{path}/records"):
        return spark.createDataFrame([], "day date")
    newest = {c.column: _stored(c.type) for c in versions[max(versions)]} if versions else {}
    stored = spark.read.schema("day date, version int").parquet(f"{path}/records")
    days = stored.groupBy("day").agg(F.max("version").alias("version")).collect()  # a row for each day
    parts = []
    for version, columns in ({0: []} | versions).items():
        own = [f"{path}/records/day={r.day or '__HIVE_DEFAULT_PARTITION__'}/version={version}" for r in days if r.version == version]
        if own:
            schema = [f"`{c.column.replace('`', '``')}` {_stored(c.type)}" for c in columns]
            part = spark.read.schema(", ".join([*schema, "day date", "version int"])).option("basePath", f"{path}/records").parquet(*own)
            quoted = {c.column: F.col(f"`{c.column.replace('`', '``')}`") for c in columns}
            parts.append(part.select("day", *[c.cast(newest[name]).alias(name) for name, c in quoted.items()]))
    return evolve_schema(*parts)


def describe_json_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per key of the table at ``path``: ``column_name, column_type, first_day, row_count, filled_count``, counted in the table as it is read."""
    versions = schema_log(spark, path)
    columns = versions[max(versions)] if versions else []
    table = read_json_table(spark, path)
    counts = F.array(*[F.struct(F.lit(c.key).alias("column_name"), F.lit(_stored(c.type)).alias("column_type"), F.lit(c.first_day).cast("date").alias("first_day"),
                                F.col("n").alias("row_count"), F.col(f"n{i}").alias("filled_count")) for i, c in enumerate(columns)])
    if not columns:
        return spark.createDataFrame([], "column_name string, column_type string, first_day date, row_count long, filled_count long")
    filled = [F.count(F.col(f"`{c.column.replace('`', '``')}`")).alias(f"n{i}") for i, c in enumerate(columns)]
    return table.agg(F.count(F.lit(1)).alias("n"), *filled).select(F.inline(counts))


def describe_json_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """:func:`describe_json_table` for several tables, each under its ``source`` name."""
    return reduce(DataFrame.unionByName, [describe_json_table(spark, path).select(F.lit(name).alias("source"), "*") for name, path in paths.items()])
