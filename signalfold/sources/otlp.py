"""OpenTelemetry OTLP/JSON export batches → span, log and metric-sample rows.

Each input row holds one export request as JSON text (``ExportTraceServiceRequest``,
``ExportLogsServiceRequest`` or ``ExportMetricsServiceRequest``). The text is parsed once with an
explicit schema and flattened with three explodes (resource → scope → item), so a batch is a narrow
projection; 64-bit integers arrive as JSON strings and are read as text, then cast.

Attribute values become text (strings as they are, numbers and booleans as their literal); maps
keep every attribute, and well-known ones are lifted into columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.functions.maps import map_of_last
from signalfold.functions.time import from_epoch_ns

ANY_VALUE = "struct<stringValue:string,intValue:string,doubleValue:double,boolValue:boolean,arrayValue:string,kvlistValue:string>"
ATTRIBUTES = f"array<struct<key:string,value:{ANY_VALUE}>>"
RESOURCE = f"struct<attributes:{ATTRIBUTES}>"
SCOPE = "struct<name:string,version:string>"

SPAN = (
    f"struct<traceId:string,spanId:string,parentSpanId:string,name:string,kind:string,startTimeUnixNano:string,"
    f"endTimeUnixNano:string,attributes:{ATTRIBUTES},status:struct<code:string,message:string>,"
    f"events:array<struct<timeUnixNano:string,name:string,attributes:{ATTRIBUTES}>>>"
)
TRACES_SCHEMA = f"struct<resourceSpans:array<struct<resource:{RESOURCE},scopeSpans:array<struct<scope:{SCOPE},spans:array<{SPAN}>>>>>>"

LOG_RECORD = (
    f"struct<timeUnixNano:string,observedTimeUnixNano:string,severityNumber:string,severityText:string,"
    f"body:{ANY_VALUE},attributes:{ATTRIBUTES},traceId:string,spanId:string>"
)
LOGS_SCHEMA = f"struct<resourceLogs:array<struct<resource:{RESOURCE},scopeLogs:array<struct<scope:{SCOPE},logRecords:array<{LOG_RECORD}>>>>>>"

NUMBER_POINT = f"struct<attributes:{ATTRIBUTES},timeUnixNano:string,asDouble:double,asInt:string>"
HISTOGRAM_POINT = (
    f"struct<attributes:{ATTRIBUTES},timeUnixNano:string,count:string,sum:double,bucketCounts:array<string>,"
    f"explicitBounds:array<double>>"
)
METRIC = (
    f"struct<name:string,unit:string,gauge:struct<dataPoints:array<{NUMBER_POINT}>>,"
    f"sum:struct<dataPoints:array<{NUMBER_POINT}>,isMonotonic:boolean,aggregationTemporality:string>,"
    f"histogram:struct<dataPoints:array<{HISTOGRAM_POINT}>,aggregationTemporality:string>>"
)
METRICS_SCHEMA = f"struct<resourceMetrics:array<struct<resource:{RESOURCE},scopeMetrics:array<struct<scope:{SCOPE},metrics:array<{METRIC}>>>>>>"

# OTLP enumerations by number and by name.
SPAN_KINDS = {"0": "SPAN_KIND_UNSPECIFIED", "1": "SPAN_KIND_INTERNAL", "2": "SPAN_KIND_SERVER", "3": "SPAN_KIND_CLIENT",
              "4": "SPAN_KIND_PRODUCER", "5": "SPAN_KIND_CONSUMER"}
STATUS_CODES = {"0": "STATUS_CODE_UNSET", "1": "STATUS_CODE_OK", "2": "STATUS_CODE_ERROR"}
# Unit suffixes appended to metric names, as the usual OTLP-to-Prometheus naming does.
UNIT_SUFFIXES = {"s": "seconds", "ms": "milliseconds", "By": "bytes", "1": "ratio", "{token}": ""}


def value_text(v: Column) -> Column:
    """An OTLP AnyValue as text."""
    return F.coalesce(
        v["stringValue"], v["intValue"], v["doubleValue"].cast("string"),
        F.lower(v["boolValue"].cast("string")), v["arrayValue"], v["kvlistValue"],
    )


def attribute_map(attrs: Column) -> Column:
    """``array<{key, value}>`` → ``map<string,string>`` (the last value wins for a repeated key)."""
    entries = F.transform(F.coalesce(attrs, F.array()), lambda a: F.struct(a["key"].alias("key"), value_text(a["value"]).alias("value")))
    return map_of_last(entries)


def _enum(c: Column, names: dict[str, str]) -> Column:
    expr = None
    for num, name in names.items():
        cond = (c == num) | (c == name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(c)


def _nanos(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("long"))


def ingest_spans(batches: DataFrame, json_col: str = "body") -> DataFrame:
    """Trace export batches → one row per span with duration and attribute maps."""
    req = batches.select(F.from_json(F.col(json_col), TRACES_SCHEMA).alias("r"))
    res = req.select(F.explode("r.resourceSpans").alias("rs"))
    scopes = res.select(attribute_map(F.col("rs.resource.attributes")).alias("resource_attributes"),
                        F.explode("rs.scopeSpans").alias("ss"))
    spans = scopes.select("resource_attributes", F.col("ss.scope.name").alias("scope_name"), F.explode("ss.spans").alias("s"))
    s = F.col("s")
    start = _nanos(s["startTimeUnixNano"])
    end = _nanos(s["endTimeUnixNano"])
    events = F.transform(
        F.coalesce(s["events"], F.array()),
        lambda e: F.struct(e["name"].alias("name"), e["timeUnixNano"].alias("time_unix_nano"),
                           attribute_map(e["attributes"]).alias("attributes")),
    )
    return spans.select(
        s["traceId"].alias("trace_id"),
        s["spanId"].alias("span_id"),
        F.when(s["parentSpanId"] != "", s["parentSpanId"]).alias("parent_span_id"),
        from_epoch_ns(start).alias("timestamp"),
        start.alias("start_ns"),
        (end - start).alias("duration_nano"),
        F.try_element_at(F.col("resource_attributes"), F.lit("service.name")).alias("service_name"),
        s["name"].alias("span_name"),
        _enum(s["kind"], SPAN_KINDS).alias("span_kind"),
        _enum(F.coalesce(s["status"]["code"], F.lit("0")), STATUS_CODES).alias("span_status_code"),
        "scope_name",
        attribute_map(s["attributes"]).alias("span_attributes"),
        "resource_attributes",
        F.to_json(events).alias("span_events"),
    )


def ingest_logs(batches: DataFrame, json_col: str = "body") -> DataFrame:
    """Log export batches → log rows: time, body, severity, scope, trace and span ids, attributes."""
    req = batches.select(F.from_json(F.col(json_col), LOGS_SCHEMA).alias("r"))
    res = req.select(F.explode("r.resourceLogs").alias("rl"))
    scopes = res.select(attribute_map(F.col("rl.resource.attributes")).alias("resource_attributes"),
                        F.explode("rl.scopeLogs").alias("sl"))
    recs = scopes.select("resource_attributes", F.col("sl.scope.name").alias("scope_name"),
                         F.explode("sl.logRecords").alias("l"))
    l = F.col("l")
    ts = F.coalesce(_nanos(l["timeUnixNano"]), _nanos(l["observedTimeUnixNano"]))
    return recs.select(
        from_epoch_ns(ts).alias("timestamp"),
        F.when(l["traceId"] != "", l["traceId"]).alias("trace_id"),
        F.when(l["spanId"] != "", l["spanId"]).alias("span_id"),
        l["severityText"].alias("severity_text"),
        "scope_name",
        value_text(l["body"]).alias("body"),
        attribute_map(l["attributes"]).alias("log_attributes"),
        "resource_attributes",
    )


def metric_base_name(name: Column, unit: Column) -> Column:
    """Dots become underscores and a known unit adds its suffix (``gen_ai.client.operation.duration``, ``s``
    → ``gen_ai_client_operation_duration_seconds``)."""
    base = F.regexp_replace(name, "[^a-zA-Z0-9_:]", "_")
    suffix = None
    for u, word in UNIT_SUFFIXES.items():
        if word:
            suffix = F.when(unit == u, F.lit(word)) if suffix is None else suffix.when(unit == u, F.lit(word))
    with_unit = F.when(suffix.isNotNull() & ~base.endswith(F.concat(F.lit("_"), suffix)), F.concat(base, F.lit("_"), suffix))
    return F.coalesce(with_unit, base)


def ingest_metrics(batches: DataFrame, json_col: str = "body") -> DataFrame:
    """Metric export batches → samples ``(metric, labels, ts, value)``.

    Gauges keep their name; monotonic sums end in ``_total``; histograms become cumulative
    ``_bucket`` series (label ``le``, ``+Inf`` last) plus ``_count`` and ``_sum``.
    """
    req = batches.select(F.from_json(F.col(json_col), METRICS_SCHEMA).alias("r"))
    res = req.select(F.explode("r.resourceMetrics").alias("rm"))
    scopes = res.select(F.explode("rm.scopeMetrics").alias("sm"))
    metrics = scopes.select(F.explode("sm.metrics").alias("m"))
    m = F.col("m")
    base = metric_base_name(m["name"], F.coalesce(m["unit"], F.lit("")))

    def number(points: Column, name: Column) -> DataFrame:
        rows = metrics.select(name.alias("metric"), F.explode(points).alias("p"))
        p = F.col("p")
        return rows.select(
            "metric", attribute_map(p["attributes"]).alias("labels"), from_epoch_ns(_nanos(p["timeUnixNano"])).alias("ts"),
            F.coalesce(p["asDouble"], p["asInt"].try_cast("double")).alias("value"),
        )

    gauges = number(m["gauge"]["dataPoints"], base)
    total = F.when(F.coalesce(m["sum"]["isMonotonic"], F.lit(False)) & ~base.endswith("_total"), F.concat(base, F.lit("_total"))).otherwise(base)
    sums = number(m["sum"]["dataPoints"], total)

    hist = metrics.select(base.alias("_base"), F.explode(m["histogram"]["dataPoints"]).alias("p"))
    p = F.col("p")
    counts = F.transform(F.coalesce(p["bucketCounts"], F.array()), lambda c: c.try_cast("double"))
    bounds = F.concat(F.transform(F.coalesce(p["explicitBounds"], F.array()), lambda b: F.regexp_replace(b.cast("string"), "\\.0$", "")),
                      F.array(F.lit("+Inf")))
    cumulative = F.transform(counts, lambda _, i: F.aggregate(F.slice(counts, 1, i + 1), F.lit(0.0), lambda a, x: a + x))
    hp = hist.select(
        "_base", attribute_map(p["attributes"]).alias("labels"), from_epoch_ns(_nanos(p["timeUnixNano"])).alias("ts"),
        F.arrays_zip(bounds.alias("le"), cumulative.alias("c")).alias("_b"),
        p["count"].try_cast("double").alias("_count"), p["sum"].alias("_sum"),
    )
    buckets = hp.select(F.concat("_base", F.lit("_bucket")).alias("metric"), "labels", "ts", F.explode("_b").alias("b")).select(
        "metric", F.map_concat("labels", F.create_map(F.lit("le"), F.col("b.le"))).alias("labels"), "ts", F.col("b.c").alias("value")
    )
    count_rows = hp.select(F.concat("_base", F.lit("_count")).alias("metric"), "labels", "ts", F.col("_count").alias("value"))
    sum_rows = hp.select(F.concat("_base", F.lit("_sum")).alias("metric"), "labels", "ts", F.col("_sum").alias("value"))
    return gauges.unionByName(sums).unionByName(buckets).unionByName(count_rows).unionByName(sum_rows)


def nanos_text(ts: Column) -> Column:
    """A timestamp as OTLP nanosecond text (the inverse of the parse above, for writers)."""
    return (F.unix_micros(ts) * 1000).cast("string")

