"""Composable ingest steps: dissect, named-group extraction, time parsing, epoch conversion and a
typed projection, chained with :func:`run_pipeline`.

Each step is a DataFrame → DataFrame transform. A step that cannot read a row records the first
reason in ``reject_reason`` and leaves the row in place; the chain then splits accepted rows from
quarantined ones, or raises when asked to fail. The presets in :mod:`signalfold.sources.logs` are
hand-tuned compositions of the same ideas.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.sources.logs import dissect_pattern, group, settle, with_groups

REJECT_COLUMN = "reject_reason"
Step = Callable[[DataFrame], DataFrame]


def _reject(df: DataFrame, bad: Column, reason: str) -> DataFrame:
    current = F.col(REJECT_COLUMN) if REJECT_COLUMN in df.columns else F.lit(None).cast("string")
    return df.withColumn(REJECT_COLUMN, F.coalesce(current, F.when(bad, F.lit(reason))))


def dissect_field(field: str, patterns: Sequence[str], ignore_missing: bool = False) -> Step:
    """Split ``field`` by the first matching dissect pattern into one column per slot.

    Slots whose names start with ``_`` are dropped. A null field is skipped when ``ignore_missing``;
    a field no pattern matches rejects the row.
    """
    compiled = [dissect_pattern(p) for p in patterns]
    names = list(dict.fromkeys(n for d in compiled for n in d.names if not n.startswith("_")))

    def step(df: DataFrame) -> DataFrame:
        text = F.col(field)
        out = df
        for i, d in enumerate(compiled):
            out = with_groups(out, text, d.regex, len(d.names), f"_d{i}")
        first_match = F.coalesce(*[F.when(F.col(f"_d{i}_ok"), F.lit(i)) for i in range(len(compiled))])
        cols = []
        for n in names:
            value = None
            for i, d in enumerate(compiled):
                if n in d.names:
                    v = group(d.names.index(n) + 1, f"_d{i}")
                    value = F.when(first_match == i, v) if value is None else value.when(first_match == i, v)
            cols.append(value.alias(n))
        matched = F.coalesce(*[F.col(f"_d{i}_ok") for i in range(len(compiled))], F.lit(False))
        keep = [c for c in df.columns if c not in names]
        out = out.select(*keep, *cols, matched.alias("_dissect_ok"))
        bad = ~F.col("_dissect_ok") & (F.lit(not ignore_missing) | text.isNotNull())
        return _reject(out, bad, f"{field}: no dissect pattern matched").drop("_dissect_ok")

    return step


def extract_named_groups(field: str, patterns: Sequence[str], ignore_missing: bool = True) -> Step:
    """Unanchored regular expressions with named groups: group ``g`` becomes column ``<field>_<g>``.

    The first pattern that matches wins; without a match the columns are null.
    """
    parsed = []
    for p in patterns:
        names = re.findall(r"\(\?P?<([A-Za-z][A-Za-z0-9_]*)>", p)
        # Group positions come from the named form; the names are then dropped, since Java group
        # names may not contain underscores.
        positions = {n: _group_index(re.sub(r"\(\?P<", "(?<", p), n) for n in names}
        java = re.sub(r"\(\?P?<[A-Za-z][A-Za-z0-9_]*>", "(", p)
        parsed.append((java, names, positions))

    def step(df: DataFrame) -> DataFrame:
        text = F.col(field)
        cols = {}
        matched = None
        for java, names, positions in parsed:
            hit = text.rlike(java)
            for n in names:
                v = F.when(hit, F.regexp_extract(text, java, positions[n]))
                cols[n] = v if n not in cols else F.when(matched, cols[n]).otherwise(v)
            matched = hit if matched is None else matched | hit
        out = df.select("*", *[c.alias(f"{field}_{n}") for n, c in cols.items()])
        if not ignore_missing:
            out = _reject(out, ~F.coalesce(matched, F.lit(False)), f"{field}: no pattern matched")
        return out

    return step


def _group_index(regex: str, name: str) -> int:
    """1-based index of a named group among all capturing groups of a Java regex."""
    idx = 0
    for m in re.finditer(r"\\.|\((\?<([A-Za-z][A-Za-z0-9_]*)>|\?)?", regex):
        if m.group(0).startswith("\\"):
            continue
        if m.group(1) is None or m.group(2):
            idx += 1
            if m.group(2) == name:
                return idx
    raise ValueError(f"no group {name!r}")


# strftime directives used by ingest pipelines and their Spark datetime pattern equivalents.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss", "%b": "MMM", "%z": "Z",
    "%.3f": ".SSS", "%.6f": "[.SSSSSS]", "%.9f": "[.SSSSSSSSS]",
}


def spark_time_pattern(strftime: str) -> str:
    """Translate a strftime format (``%d/%b/%Y:%H:%M:%S %z``) into a Spark datetime pattern.

    A trailing literal ``Z`` means UTC and reads as a zone offset (``X``).
    """
    out, i = [], 0
    while i < len(strftime):
        for token, spark in sorted(STRFTIME_TO_SPARK.items(), key=lambda kv: -len(kv[0])):
            if strftime.startswith(token, i):
                out.append(spark)
                i += len(token)
                break
        else:
            ch = strftime[i]
            if ch == "Z" and i == len(strftime) - 1:
                out.append("X")
            elif ch.isalpha():
                out.append(f"'{ch}'")
            else:
                out.append(ch)
            i += 1
    return "".join(out)


def parse_time(fields: Sequence[str], formats: Sequence[str], ignore_missing: bool = True) -> Step:
    """Text → UTC timestamp with the first format that reads it; unreadable text rejects the row."""
    patterns = [spark_time_pattern(f) for f in formats]

    def step(df: DataFrame) -> DataFrame:
        out = df
        for field in fields:
            text = F.col(field).cast("string")
            parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])
            out = out.withColumn(f"_{field}_t", parsed)
            bad = F.col(f"_{field}_t").isNull() & (text.isNotNull() | F.lit(not ignore_missing))
            out = _reject(out, bad, f"{field}: unreadable time").withColumn(field, F.col(f"_{field}_t")).drop(f"_{field}_t")
        return out

    return step


EPOCH_RESOLUTIONS = {"second": 1_000_000_000, "millisecond": 1_000_000, "microsecond": 1_000, "nanosecond": 1}


def from_epoch(field: str, resolution: str = "millisecond", ignore_missing: bool = True) -> Step:
    """An epoch number at ``resolution`` → timestamp; a value that is already a time is cut to it."""
    unit_ns = EPOCH_RESOLUTIONS[resolution]

    def step(df: DataFrame) -> DataFrame:
        c = F.col(field)
        if dict(df.dtypes).get(field) in ("timestamp", "timestamp_ntz"):
            us = F.unix_micros(c.cast("timestamp"))
            unit_us = max(unit_ns // 1000, 1)
            value = F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))
        else:
            n = c.cast("string").try_cast("long")
            value = F.timestamp_micros(F.call_function("div", n * F.lit(unit_ns), F.lit(1000))) if unit_ns >= 1000 \
                else F.timestamp_micros(F.call_function("div", n, F.lit(1000 // unit_ns)))
        out = df.withColumn(field, value)
        return _reject(out, c.isNotNull() & F.col(field).isNull(), f"{field}: not an epoch number") if not ignore_missing else out

    return step


@dataclass(frozen=True)
class Field:
    """One output column of a typed projection: source name, output name, type and index role."""

    source: str
    name: str | None = None
    type: str = "string"
    role: str = "field"  # field, tag, fulltext or timestamp

    @property
    def target(self) -> str:
        return self.name or self.source


# Range checks for unsigned types, which Spark does not have.
UNSIGNED = {"uint8": ("int", 255), "uint16": ("int", 65535), "uint32": ("long", 4294967295)}
TYPE_NAMES = {"int32": "int", "int64": "long", "float64": "double", "float32": "float", "string": "string", "time": "timestamp",
              "timestamp": "timestamp"}


def typed_projection(fields: Sequence[Field]) -> Step:
    """Keep only the listed fields, renamed and cast; a value that does not cast rejects the row.

    Roles travel as column metadata (``{"role": "tag"}``) for writers that cluster by tag.
    """

    def step(df: DataFrame) -> DataFrame:
        cols, checks = [], []
        for f in fields:
            src = F.col(f.source)
            if f.type in UNSIGNED:
                spark_type, top = UNSIGNED[f.type]
                v = F.when(src.cast("string").rlike("^[0-9]+$"), src.cast("string").try_cast(spark_type))
                v = F.when((v >= 0) & (v <= top), v)
            else:
                spark_type = TYPE_NAMES.get(f.type, f.type)
                v = src if dict(df.dtypes).get(f.source) == spark_type else src.cast("string").try_cast(spark_type)
            cols.append(v.alias(f.target, metadata={"role": f.role}))
            checks.append((src.isNotNull() & v.isNull(), f"{f.source}: not a {f.type}"))
        keep = [REJECT_COLUMN] if REJECT_COLUMN in df.columns else []
        out = df.select(*cols, *keep, *[c.alias(f"_bad{i}") for i, (c, _) in enumerate(checks)])
        for i, (_, reason) in enumerate(checks):
            out = _reject(out, F.col(f"_bad{i}"), reason)
        return out.drop(*[f"_bad{i}" for i in range(len(checks))])

    return step


def run_pipeline(df: DataFrame, steps: Sequence[Step], on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Apply ``steps`` in order; later steps see earlier outputs.

    Returns ``(accepted, rejected)``. With ``on_error="fail"`` a rejected row raises an error instead.
    """
    out = df.withColumn(REJECT_COLUMN, F.lit(None).cast("string")) if REJECT_COLUMN not in df.columns else df
    for step in steps:
        out = step(out)
    out = settle(out)
    if on_error == "fail":
        out = out.withColumn(REJECT_COLUMN, F.when(F.col(REJECT_COLUMN).isNotNull(),
                                                   F.raise_error(F.concat(F.lit("pipeline rejected a row: "), F.col(REJECT_COLUMN)))))
    accepted = out.where(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN)
    rejected = out.where(F.col(REJECT_COLUMN).isNotNull())
    return accepted, rejected
