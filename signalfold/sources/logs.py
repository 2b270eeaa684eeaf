"""Log lines → typed log tables.

Each preset is one narrow projection over the raw lines (no shuffle): a ``dissect`` pattern or a
regular expression splits the line, dates are parsed, fields are cast, and every row gets a reject
reason or none. :func:`split_rejects` turns that into the accepted table and a quarantine table, so a
bad line never stops a job and never disappears silently.

``dissect`` patterns use ``%{name}`` slots between literal text. A slot ends at the first following
occurrence of the literal after it (never a later one), and a slot at the end runs to the end of the
line, the same rule as an ingest pipeline's dissect processor.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.functions.text import java_regex_literal
from signalfold.functions.time import truncate_millis

# Time format of web server access logs, e.g. 24/Jun/2025:23:23:35 -0700.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
REJECT_COLUMN = "reject_reason"

_SLOT = re.compile(r"%\{([^}]*)\}")


@dataclass(frozen=True)
class Dissect:
    regex: str
    names: list[str]


def dissect_pattern(pattern: str) -> Dissect:
    """Compile a dissect pattern into one anchored Java regular expression."""
    pieces = _SLOT.split(pattern)
    literals, names = pieces[0::2], pieces[1::2]
    out = ["(?s)^", java_regex_literal(literals[0]) if literals[0] else ""]
    for i, name in enumerate(names):
        following = literals[i + 1]
        if following:
            # Atomic: the slot stops at the first occurrence of the next literal, no backtracking.
            out.append("(?>(.*?)" + java_regex_literal(following) + ")")
        else:
            out.append("(.*)")
    out.append("\\z")
    return Dissect("".join(out), names)


# Joins the captured groups of one match; lines holding it take the slower group-by-group path.
GROUP_SEPARATOR = "\u001f"


def with_groups(df: DataFrame, text: Column, regex: str, count: int, name: str = "_g") -> DataFrame:
    """Add ``<name>_ok`` (whole-value match) and ``<name>`` (array of the ``count`` groups).

    The value is matched once: ``regexp_replace`` rewrites it into its groups joined by a separator
    and ``split`` takes them apart. Later projections read the two columns, so no field repeats the
    match (a field inside a conditional would otherwise evaluate it again).
    """
    matched = text.rlike(regex)
    joined = F.regexp_replace(text, regex, GROUP_SEPARATOR.join(f"${i}" for i in range(1, count + 1)))
    slow = F.array(*[F.regexp_extract(text, regex, i) for i in range(1, count + 1)])
    groups = F.when(matched, F.when(text.contains(GROUP_SEPARATOR), slow).otherwise(F.split(joined, GROUP_SEPARATOR, -1)))
    return df.select("*", matched.alias(f"{name}_ok"), groups.alias(name))


def group(i: int, name: str = "_g") -> Column:
    """Group ``i`` (1-based) added by :func:`with_groups`; null when the value did not match."""
    return F.get(F.col(name), i - 1)


def with_dissect(df: DataFrame, text: Column, pattern: str, name: str = "_g") -> tuple[DataFrame, dict[str, Column]]:
    """Add the fields of a dissect pattern as one array column; returns the frame and ``{field: column}``."""
    d = dissect_pattern(pattern)
    out = with_groups(df, text, d.regex, len(d.names), name)
    return out, {n: group(i + 1, name) for i, n in enumerate(d.names)}


def settle(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter.

    A filter on a parsed column (such as ``reject_reason IS NULL``) would otherwise be pushed below
    the parsing projection with the parsing expressions copied into it, running every regular
    expression twice. Rows pass through a one-element ``inline``, which filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def split_rejects(df: DataFrame, accepted_columns: list[str], reject_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a parsed frame on its reject reason into (accepted rows, quarantined rows)."""
    accepted = df.where(F.col(REJECT_COLUMN).isNull()).select(*accepted_columns)
    rejected = df.where(F.col(REJECT_COLUMN).isNotNull()).select(*reject_columns, REJECT_COLUMN)
    return accepted, rejected


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, or null when every check passes."""
    expr = None
    for ok, reason in checks:
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) if expr is None else expr.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(reason)
        )
    return expr.otherwise(F.lit(None).cast("string"))


def _int32(text: Column) -> Column:
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


def _uint32(text: Column) -> Column:
    as_long = F.when(text.rlike("^0*[0-9]{1,10}\\z"), text.try_cast("long"))
    return F.when(as_long < (1 << 32), as_long)


def _access_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(ACCESS_TIME_FORMAT))


# ---------------------------------------------------------------------------------------------
# Combined access log, strict form: the stream ingest of the access-log topic.

# The whole line, field by field; any text may follow the agent.
ACCESS_LINE = (
    "(?s)^(\\S+) \\S+ \\S+ "  # client, identity, user
    "\\[([0-9]{2}/(?:" + MONTHS + ")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\] "  # local time and offset
    '"(\\S+)\\s+(\\S+)\\s+(\\S+)" '  # method, uri, protocol
    "([0-9]{3}) ([0-9]+) "  # status, size
    '"[^"]*" "([^"]*)".*\\z'  # referer, agent
)
ACCESS_LOG_COLUMNS = ["access_time", "client", "method", "uri", "protocol", "status", "size", "agent"]


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Combined-format lines → access_log rows plus a reject reason.

    The whole line must match; trailing text after the agent is allowed, a size of ``-`` is not,
    and any carriage return or line feed rejects the line.
    """
    keep = keep or []
    line = F.col(line_col)
    m = with_groups(lines, line, ACCESS_LINE, 8)
    typed = m.select(
        *keep,
        line.alias("raw_line"),
        F.coalesce(F.col("_g_ok") & ~line.rlike("[\\r\\n]"), F.lit(False)).alias("_ok"),
        _access_time(group(2)).alias("_time"),
        *[group(i).alias(n) for i, n in ((1, "client"), (3, "method"), (4, "uri"), (5, "protocol"), (8, "agent"))],
        group(6).try_cast("int").alias("status"),
        group(7).try_cast("double").alias("size"),
    )
    reason = _reason(
        (F.col("raw_line").isNotNull(), "empty line"),
        (F.col("_ok"), "pattern not matched"),
        (F.col("_time").isNotNull(), "bad time"),
    )
    ok = F.col("_ok")
    return settle(typed.select(
        *keep, "raw_line",
        F.when(ok, truncate_millis("_time")).alias("access_time"),
        *[F.when(ok, F.col(c)).alias(c) for c in ACCESS_LOG_COLUMNS[1:]],
        reason.alias(REJECT_COLUMN),
    ))


# ---------------------------------------------------------------------------------------------
# Proxy access log preset: agent platform, endpoint and trace id split out.

COMBINED_LOOSE = '^(\\S+) (\\S+) (\\S+) \\[([^\\]]*)\\] "([^"]*)" (\\S+) (\\S+) "([^"]*)" "([^"]*)"\\z'
REQUEST_LINE = "^([^ ]+) ([^ ]+) ([^ ]+)\\z"
# In the uri: the first "/" followed by ASCII letters is the endpoint, the rest after one optional "/" the trace id.
ENDPOINT_PATTERN_ANCHORED = "(?s)^(.*?)(/[a-zA-Z]+)/?(.*)\\z"
# In the agent: the text between the first " (" and the next "; ".
UA_PLATFORM_PATTERN = "(?s)^.*? \\((.*?); .*\\z"
PROXY_LOG_COLUMNS = [
    "access_time", "client", "ua_platform", "referer", "method", "endpoint", "trace_id", "protocol", "status",
    "size", "agent",
]


def parse_proxy_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Proxy access lines → proxy_log rows (agent platform, endpoint, trace id) plus a reject reason."""
    keep = keep or []
    line = F.col(line_col)
    m = with_groups(lines, line, COMBINED_LOOSE, 9)
    m = with_groups(m, group(5), REQUEST_LINE, 3, "_r")
    m = with_groups(m, group(2, "_r"), ENDPOINT_PATTERN_ANCHORED, 3, "_u")
    m = with_groups(m, group(9), UA_PLATFORM_PATTERN, 1, "_p")
    typed = m.select(
        *keep,
        line.alias("raw_line"),
        F.col("_g_ok").alias("_ok"),
        _access_time(group(4)).alias("_time"),
        group(1).alias("client"),
        group(1, "_p").alias("ua_platform"),
        F.col("_p_ok").alias("_ua_ok"),
        group(8).alias("referer"),
        F.col("_r_ok").alias("_req_ok"),
        group(1, "_r").alias("method"),
        group(2, "_u").alias("endpoint"),
        group(3, "_u").alias("trace_id"),
        group(3, "_r").alias("protocol"),
        F.when(group(6).rlike("^0*[0-9]{1,5}\\z"), group(6).try_cast("int")).alias("status"),
        group(7).alias("_size_text"),
        group(9).alias("agent"),
    )
    size_text = F.col("_size_text")
    size_ok = (size_text == "-") | size_text.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z")
    reason = _reason(
        (F.col("raw_line").isNotNull(), "empty line"),
        (F.col("_ok"), "pattern not matched"),
        (F.col("_time").isNotNull(), "bad time"),
        (F.col("_req_ok"), "bad request line"),
        (F.col("_ua_ok"), "agent without platform"),
        (F.col("status").isNotNull() & (F.col("status") <= 65535), "status out of range"),
        (size_ok, "bad size"),
    )
    return settle(
        typed.select(
        *keep, "raw_line",
        F.date_trunc("second", "_time").alias("access_time"),
        "client", "ua_platform", "referer", "method", "endpoint", "trace_id", "protocol", "status",
        F.when(size_text != "-", size_text.try_cast("double")).alias("size"),
        "agent",
        reason.alias(REJECT_COLUMN),
    )
    )


# ---------------------------------------------------------------------------------------------
# Topic log preset.

TOPIC_LOG_PATTERN = '%{ip} - - [%{datetime}] "%{method} %{path} %{protocol}" %{status} %{size} "-" "%{user_agent}"'
TOPIC_LOG_COLUMNS = ["ip", "method", "protocol", "path", "user_agent", "status", "size", "datetime", "timestamp"]


def topic_fields(df: DataFrame, line: Column, time_col: str = "received_at", name: str = "_g") -> tuple[DataFrame, dict, list]:
    """Dissect the topic-log preset: the frame with the match added, typed fields, and checks."""
    m, f = with_dissect(df, line, TOPIC_LOG_PATTERN, name)
    typed = {
        "ip": f["ip"], "method": f["method"], "protocol": f["protocol"], "path": f["path"], "user_agent": f["user_agent"],
        "status": _uint32(f["status"]), "size": _uint32(f["size"]), "datetime": _access_time(f["datetime"]),
        "timestamp": truncate_millis(F.col(time_col)),
    }
    checks = [(F.col(f"{name}_ok"), "pattern not matched"), ("datetime", "bad time"), ("status", "bad status"),
              ("size", "bad size")]
    return m, typed, checks


def _typed_parse(lines: DataFrame, line: Column, keep: list[str], built, columns: list[str], empty_reason: str) -> DataFrame:
    m, typed, checks = built
    stage = m.select(*keep, line.alias("raw_line"), *[c.alias(n) for n, c in typed.items()],
                     *[c.alias(f"_ok{i}") for i, (c, _) in enumerate(checks) if not isinstance(c, str)])
    conds = [(F.col("raw_line").isNotNull(), empty_reason)]
    for i, (c, reason) in enumerate(checks):
        conds.append((F.col(c).isNotNull() if isinstance(c, str) else F.col(f"_ok{i}"), reason))
    return settle(stage.select(*keep, "raw_line", *columns, _reason(*conds).alias(REJECT_COLUMN)))


def parse_topic_log(lines: DataFrame, line_col: str = "line", time_col: str = "received_at",
                    keep: list[str] | None = None) -> DataFrame:
    """Access lines → topic_log rows plus a reject reason."""
    line = F.col(line_col)
    return _typed_parse(lines, line, keep or [], topic_fields(lines, line, time_col), TOPIC_LOG_COLUMNS, "empty line")


# ---------------------------------------------------------------------------------------------
# Common log preset (no referer or agent).

COMMON_LOG_PATTERN = '%{ip_address} - %{user} [%{request_time}] "%{http_method} %{request_path} HTTP/%{http_version}" %{status_code} %{response_size}'
COMMON_LOG_COLUMNS = [
    "ip_address", "user", "request_time", "http_method", "request_path", "http_version", "status_code",
    "response_size",
]


def common_fields(df: DataFrame, line: Column, name: str = "_g") -> tuple[DataFrame, dict, list]:
    """Dissect the common-log preset: the frame with the match added, typed fields, and checks."""
    m, f = with_dissect(df, line, COMMON_LOG_PATTERN, name)
    typed = {
        "ip_address": f["ip_address"], "user": f["user"], "request_time": _access_time(f["request_time"]),
        "http_method": f["http_method"], "request_path": f["request_path"], "http_version": f["http_version"],
        "status_code": _int32(f["status_code"]), "response_size": _int32(f["response_size"]),
    }
    checks = [(F.col(f"{name}_ok"), "pattern not matched"), ("request_time", "bad time"), ("status_code", "bad status"),
              ("response_size", "bad size")]
    return m, typed, checks


def parse_common_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Common-format lines → common_log rows plus a reject reason."""
    line = F.col(line_col)
    return _typed_parse(lines, line, keep or [], common_fields(lines, line), COMMON_LOG_COLUMNS, "empty line")


# ---------------------------------------------------------------------------------------------
# Bulk-document log preset: the request line is kept whole.

BULK_LOG_PATTERN = '%{ip_address} - - [%{timestamp}] "%{http_method} %{request_line}" %{status_code} %{response_size} "-" "%{user_agent}"'
BULK_LOG_COLUMNS = ["ip_address", "http_method", "request_line", "status_code", "response_size", "user_agent", "timestamp"]


def bulk_message(documents: DataFrame, doc_col: str, field: str = "message") -> Column:
    """The ``field`` of each bulk-indexed JSON document."""
    return F.get_json_object(F.col(doc_col), f"$.{field}")


def bulk_fields(df: DataFrame, line: Column, name: str = "_g") -> tuple[DataFrame, dict, list]:
    """Dissect the bulk-log preset: the frame with the match added, typed fields, and checks."""
    m, f = with_dissect(df, line, BULK_LOG_PATTERN, name)
    typed = {
        "ip_address": f["ip_address"], "http_method": f["http_method"], "request_line": f["request_line"],
        "status_code": _int32(f["status_code"]), "response_size": _int32(f["response_size"]),
        "user_agent": f["user_agent"], "timestamp": _access_time(f["timestamp"]),
    }
    checks = [(F.col(f"{name}_ok"), "pattern not matched"), ("timestamp", "bad time"), ("status_code", "bad status"),
              ("response_size", "bad size")]
    return m, typed, checks


def parse_bulk_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Bulk-document messages → bulk_log rows plus a reject reason."""
    line = F.col(line_col)
    return _typed_parse(lines, line, keep or [], bulk_fields(lines, line), BULK_LOG_COLUMNS, "empty message")


# ---------------------------------------------------------------------------------------------
# JSON application logs.

NUMBER_TEXT = "^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*\\z"
SERVER_TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?\\z"
SERVER_LOG_COLUMNS = ["trace_id", "payload_size", "delay", "timestamp"]
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_type(v: Column) -> Column:
    """The JSON type of a variant value: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID``, …; null if absent."""
    return F.schema_of_variant(v)


def is_json_number(t: Column) -> Column:
    """True for the VARIANT types of JSON numbers."""
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def json_double(v: Column) -> tuple[Column, Column]:
    """``(value, ok)`` for a JSON number or quoted number; null or absent is ok and null."""
    t = variant_type(v)
    as_text = F.try_variant_get(v, "$", "string")
    number = F.when(is_json_number(t), F.try_variant_get(v, "$", "double")).when(
        (t == "STRING") & as_text.rlike(NUMBER_TEXT), F.trim(as_text).try_cast("double")
    )
    ok = t.isNull() | (t == "VOID") | number.isNotNull()
    return number, ok


def parse_server_log(lines: DataFrame, message_col: str = "message", keep: list[str] | None = None) -> DataFrame:
    """Application JSON log lines → server_log rows (trace id, payload size, delay, time)."""
    keep = keep or []
    parsed = lines.select(*keep, F.col(message_col).alias("raw_line"), F.try_parse_json(F.col(message_col)).alias("_v"))
    v = F.col("_v")
    payload, payload_ok = json_double(F.try_variant_get(v, "$.payload_size", "variant"))
    delay, delay_ok = json_double(F.try_variant_get(v, "$.delay", "variant"))
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    ts_is_text = variant_type(F.try_variant_get(v, "$.timestamp", "variant")) == "STRING"
    typed = parsed.select(
        *keep, "raw_line",
        variant_type(v).startswith("OBJECT").alias("_is_object"),
        F.try_variant_get(v, "$.trace_id", "string").alias("trace_id"),
        payload.alias("payload_size"), payload_ok.alias("_payload_ok"),
        delay.alias("delay"), delay_ok.alias("_delay_ok"),
        F.when(ts_is_text & ts_text.rlike(SERVER_TIME_TEXT), F.to_timestamp(ts_text)).alias("_ts"),
    )
    reason = _reason(
        (F.col("_is_object"), "not a JSON object"),
        (F.col("_payload_ok"), "bad payload_size"),
        (F.col("_delay_ok"), "bad delay"),
        (F.col("_ts").isNotNull(), "missing or bad timestamp"),
    )
    return settle(
        typed.select(
        *keep, "raw_line", "trace_id", "payload_size", "delay", truncate_millis("_ts").alias("timestamp"),
        reason.alias(REJECT_COLUMN),
    )
    )


# Keys that the application logs, in the order of the table's columns, and whether they hold numbers.
JSON_LOG_KEYS = [("trace_id", False), ("payload_size", True), ("delay", True), ("timestamp", False), ("worker", False)]


def is_json_object(message_col: str) -> Column:
    """True when the text is one JSON object; null when it is no JSON."""
    return variant_type(F.try_parse_json(F.col(message_col))).startswith("OBJECT")


def json_values(keys: list[tuple[str, bool]], message_col: str) -> list[Column]:
    """The values of top-level JSON keys: numbers as doubles (a quoted number converts, other values are null), the rest as text."""
    v = F.try_parse_json(F.col(message_col))
    values = []
    for key, numeric in keys:
        path = "$['" + key.replace("'", "\\'") + "']"
        values.append((json_double(F.try_variant_get(v, path, "variant"))[0] if numeric else F.try_variant_get(v, path, "string")).alias(key))
    return values


def parse_json_logs(lines: DataFrame, keys: list[tuple[str, bool]], message_col: str = "message",
                    keep_before: list[str] | None = None, keep_after: list[str] | None = None) -> DataFrame:
    """JSON log lines → one column for each key; rows that are not one JSON object are dropped."""
    return lines.where(is_json_object(message_col)).select(*(keep_before or []), *json_values(keys, message_col), *(keep_after or []))
