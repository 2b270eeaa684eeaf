"""Typed views over flattened OpenTelemetry spans and log records.

LLM calls are spans whose attributes carry ``gen_ai.system``; their model and token counts live in
the attribute map as text and are read here once, as typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.functions.text import json_long

LLM_SCOPE = "opentelemetry.instrumentation.llm"
ERROR_STATUSES = ["Error", "STATUS_CODE_ERROR"]


def attr(name: str, col: str = "span_attributes") -> Column:
    """A span attribute value, null when absent."""
    return F.try_element_at(F.col(col), F.lit(name))


def is_llm_span() -> Column:
    """True for spans of LLM calls (their attributes name a ``gen_ai.system``)."""
    return F.map_contains_key(F.col("span_attributes"), F.lit("gen_ai.system"))


def llm_spans(spans: DataFrame) -> DataFrame:
    """LLM call spans with model and token counts as typed columns (duplicates as written)."""
    return spans.where(is_llm_span()).select(
        "*",
        attr("gen_ai.request.model").alias("model"),
        json_long(attr("gen_ai.usage.input_tokens")).alias("input_tokens"),
        json_long(attr("gen_ai.usage.output_tokens")).alias("output_tokens"),
    )


# A quoted JSON string (kept as written) or a run of white space (dropped) — scanned left to right.
JSON_TOKEN_OR_SPACE = '("(?:[^"\\\\]|\\\\.)*+")|\\s+'


def compact_json(text) -> Column:
    """JSON text without the white space between tokens, keys and elements in their written order;
    unparsable text → null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.try_parse_json(c).isNotNull(), F.regexp_replace(c, JSON_TOKEN_OR_SPACE, "$1"))


def message_fields(body) -> tuple[Column, Column]:
    """(role, content) of an LLM message log body.

    role is ``message.role`` when it is a string, else ``user``; content is ``message.content`` when
    present, else the top-level ``content``.
    """
    v = F.try_parse_json(F.col(body) if isinstance(body, str) else body)
    role_v = F.try_variant_get(v, "$.message.role", "variant")
    role = F.when(F.schema_of_variant(role_v) == "STRING", F.try_variant_get(role_v, "$", "string")).otherwise(F.lit("user"))
    content = F.coalesce(
        F.try_variant_get(v, "$.message.content", "string"), F.try_variant_get(v, "$.content", "string")
    )
    return role, content


def has_message_role(body) -> Column:
    """True when an LLM message body carries ``message.role``."""
    v = F.try_parse_json(F.col(body) if isinstance(body, str) else body)
    t = F.schema_of_variant(F.try_variant_get(v, "$.message.role", "variant"))
    return t.isNotNull() & (t != "VOID")
