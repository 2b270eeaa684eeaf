"""Scraped metric text and label-stream log pushes → samples and tagged log rows.

Scrapes: each row is one scrape of one target — exposition-format text plus the target's ``job``
and ``instance``. Every sample line ``name{label="value",…} value [timestamp_ms]`` becomes one
sample; ``#`` lines are comments. The target's labels are added to each sample; a scraped label of
the same name is kept as ``exported_<name>``. A sample without its own timestamp takes the scrape time.

Pushes: each row is one push body ``{"streams": [{"stream": {labels}, "values": [[ts_ns, line], …]}]}``;
every value becomes a row with the stream's labels, the line, and its time cut to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.functions.maps import map_of_last
from signalfold.functions.time import from_epoch_ns
from signalfold.sources.logs import group, settle, with_groups

# A label pair (name and quoted value with \\, \" and \n escapes), captured and uncaptured.
LABEL = '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\\\]|\\\\.)*+)"'
LABEL_PAIR = '[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\\\]|\\\\.)*+"'
# name{labels} value [timestamp_ms]
SAMPLE_LINE = (
    "^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\\{((?:" + LABEL_PAIR + ")(?:," + LABEL_PAIR + ")*+,?)?\\})?"
    "[ \\t]+([^ \\t]+)(?:[ \\t]+(-?[0-9]+))?[ \\t]*\\z"
)
TARGET_LABELS = ["job", "instance"]
REJECT_COLUMN = "reject_reason"


def _unescape_label(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "\\\\n", "\n"), '\\\\"', '"'), "\\\\\\\\", "\\\\")


def _sample_value(text: Column) -> Column:
    t = F.lower(text)
    return (
        F.when(t.isin("+inf", "inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(t.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(t == "nan", F.lit(float("nan")))
        .when(text.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"), text.try_cast("double"))
    )


def scrape_lines(scrapes: DataFrame, body_col: str = "body", time_col: str = "scraped_at") -> DataFrame:
    """One row per non-comment line of each scrape, with its parse and a reject reason."""
    lines = scrapes.select(
        *[c for c in scrapes.columns if c != body_col],
        F.posexplode(F.split(F.col(body_col), "\n")).alias("line_no", "line"),
    ).where((F.trim("line") != "") & ~F.ltrim("line").startswith("#"))
    m = with_groups(lines, F.col("line"), SAMPLE_LINE, 4)
    label_text = F.coalesce(group(2), F.lit(""))
    parsed = m.select(
        *lines.columns,
        group(1).alias("metric"),
        map_of_last(
            F.zip_with(
                F.regexp_extract_all(label_text, F.lit(LABEL), 1),
                F.regexp_extract_all(label_text, F.lit(LABEL), 2),
                lambda k, v: F.struct(k.alias("key"), _unescape_label(v).alias("value")),
            )
        ).alias("_scraped"),
        _sample_value(group(3)).alias("value"),
        F.when(group(4) != "", F.timestamp_millis(group(4).try_cast("long"))).alias("_own_ts"),
        F.col("_g_ok").alias("_ok"),
    )
    reason = F.when(~F.col("_ok"), F.lit("malformed sample line")).when(F.col("value").isNull(), F.lit("bad value"))
    return settle(parsed.select("*", reason.alias(REJECT_COLUMN)))


def ingest_scrapes(scrapes: DataFrame, body_col: str = "body", time_col: str = "scraped_at") -> DataFrame:
    """Accepted samples ``(metric, labels, ts, value)`` labelled with their target."""
    lines = scrape_lines(scrapes, body_col, time_col).where(F.col(REJECT_COLUMN).isNull())
    scraped = F.col("_scraped")
    own_name = lambda k: F.when(k.isin(*TARGET_LABELS), F.concat(F.lit("exported_"), k)).otherwise(k)
    renamed = map_of_last(
        F.transform(F.map_entries(scraped), lambda e: F.struct(own_name(e["key"]).alias("key"), e["value"].alias("value")))
    )
    target = F.map_filter(
        F.create_map(*[x for t in TARGET_LABELS for x in (F.lit(t), F.col(t))]), lambda _, v: v.isNotNull() & (v != "")
    )
    return lines.select(
        "metric", F.map_concat(renamed, target).alias("labels"), F.coalesce("_own_ts", time_col).alias("ts"), "value"
    )


PUSH_SCHEMA = "struct<streams:array<struct<stream:map<string,string>,values:array<array<string>>>>>"


def ingest_pushes(pushes: DataFrame, body_col: str = "body") -> DataFrame:
    """Label-stream pushes → ``(ts, labels, line)`` rows, time cut to whole seconds."""
    parsed = pushes.select(F.from_json(F.col(body_col), PUSH_SCHEMA).alias("p"))
    streams = parsed.select(F.explode("p.streams").alias("s"))
    values = streams.select(F.col("s.stream").alias("labels"), F.explode("s.values").alias("v"))
    ns = F.when(F.get(F.col("v"), 0).rlike("^[0-9]+\\z"), F.get(F.col("v"), 0).try_cast("long"))
    return values.select(
        F.date_trunc("second", from_epoch_ns(ns)).alias("ts"), "labels", F.get(F.col("v"), 1).alias("line")
    ).where(F.col("ts").isNotNull())
