"""Column expressions that shape raw edge requests.

They keep tag cardinality bounded (route groups), turn the raw Content-Length header into a safe byte
count and cut long text the way a JavaScript worker does (in UTF-16 code units). All are native
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route grouping rules: path segments kept (the leading empty one plus 8), and the three patterns
# that collapse an id-like segment, tested in this order, ignoring case.
MAX_ROUTE_PARTS = 9
UUID_SEGMENT = "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
NUMERIC_SEGMENT = "^[0-9]+$"
HEX_SEGMENT = "(?i)^[0-9a-f]{16,}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_route(path) -> Column:
    """Collapse ids in a URL path: UUID → ``:uuid``, digits → ``:id``, 16+ hex digits → ``:hex``.

    Keeps the first nine ``/``-separated parts; empty parts stay; an empty result is ``/``.
    """
    parts = F.slice(F.split(_col(path), "/", -1), 1, MAX_ROUTE_PARTS)
    mapped = F.transform(
        parts,
        lambda s: F.when(s == "", s)
        .when(s.rlike(UUID_SEGMENT), F.lit(":uuid"))
        .when(s.rlike(NUMERIC_SEGMENT), F.lit(":id"))
        .when(s.rlike(HEX_SEGMENT), F.lit(":hex"))
        .otherwise(s),
    )
    joined = F.array_join(mapped, "/")
    return F.when(joined == "", F.lit("/")).otherwise(joined)


# JavaScript's Number(text) grammar after trimming white space: decimal literals with optional
# sign, fraction and exponent; signed Infinity; unsigned 0x / 0o / 0b integers.
_JS_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_JS_INFINITY = "^[+-]?Infinity$"
_JS_HEX = "^0[xX][0-9a-fA-F]+$"
_JS_OCT = "^0[oO][0-7]+$"
_JS_BIN = "^0[bB][01]+$"
# JavaScript trims these white-space and line-terminator characters before converting.
_JS_SPACE = "^[\\s\\x{00A0}\\x{FEFF}\\x{2028}\\x{2029}\\p{Zs}]+|[\\s\\x{00A0}\\x{FEFF}\\x{2028}\\x{2029}\\p{Zs}]+$"


def js_byte_count(raw) -> Column:
    """A Content-Length header read as a JavaScript number, made safe for a bigint column.

    Null, unreadable, negative or infinite values give 0; others are truncated toward zero.
    Empty (or all white-space) text is 0, as in JavaScript.
    """
    t = F.regexp_replace(_col(raw), _JS_SPACE, "")
    number = (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike(_JS_DECIMAL), t.try_cast("double"))
        .when(t.rlike(_JS_INFINITY), F.lit(float("inf")))
        .when(t.rlike(_JS_HEX), F.conv(t.substr(F.lit(3), F.length(t)), 16, 10).try_cast("double"))
        .when(t.rlike(_JS_OCT), F.conv(t.substr(F.lit(3), F.length(t)), 8, 10).try_cast("double"))
        .when(t.rlike(_JS_BIN), F.conv(t.substr(F.lit(3), F.length(t)), 2, 10).try_cast("double"))
    )
    safe = F.when(
        number.isNotNull() & ~F.isnan(number) & (number >= 0) & (number != float("inf")),
        F.floor(number),
    )
    return F.coalesce(safe.try_cast("long"), F.lit(0).cast("long"))


def utf16_prefix(text, units: int) -> Column:
    """The first ``units`` UTF-16 code units of ``text`` (JavaScript ``slice(0, units)``).

    Text of at most ``units // 2`` characters can never be longer and passes unchanged. A cut that
    would split a surrogate pair keeps the whole character out, since half a pair has no UTF-8 form.
    """
    c = _col(text)
    raw = F.encode(c, "UTF-16BE")
    nbytes = F.lit(2 * units)
    # High surrogate (D800-DBFF) as the last kept code unit: first byte in 0xD8..0xDB.
    last_unit_high = F.conv(F.hex(F.substring(raw, 2 * units - 1, 1)), 16, 10).cast("int").between(0xD8, 0xDB)
    cut = F.when(last_unit_high, nbytes - 2).otherwise(nbytes)
    shortened = F.decode(F.substring(raw, F.lit(1), cut), "UTF-16BE")
    return F.when(c.isNull(), c).when(F.length(c) * 2 <= units, c).when(
        F.octet_length(raw) <= nbytes, c
    ).otherwise(shortened)
