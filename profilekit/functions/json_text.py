"""Strict JSON parsing as Column expressions.

``try_parse_json`` already rejects NaN and repeated object keys, but it accepts text
after the first value (``[1] junk``). Wrapping the text as ``[<text>\n,"<marker>"]`` and
requiring exactly the value and the marker makes trailing text, a second value, a
byte-order mark or an unterminated string fail as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = "end-of-text-4c1d9e"
_ARRAY, _END = "array-4c1d9e", "end-4c1d9e"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_json(col: Column | str) -> Column:
    """The text as a VARIANT when it is exactly one JSON value (white space around allowed); else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit(f'\n,"{_MARKER}"]')))
    complete = (F.try_variant_get(wrapped, "$[1]", "string") == _MARKER) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_array(col: Column | str) -> Column:
    """The elements when the text is exactly one JSON array, whatever its size; else NULL.

    A VARIANT holds a bounded number of bytes. Here each element is one, so only a single
    element is bounded, not the array.
    """
    wrapped = F.concat(F.lit(f'{{"{_ARRAY}":'), _c(col), F.lit(f'\n,"{_END}":"{_MARKER}"}}'))
    parsed = F.from_json(wrapped, f"`{_ARRAY}` array<variant>, `{_END}` string", {
        "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    return F.when(parsed[_END] == _MARKER, parsed[_ARRAY])


def json_type(v: Column) -> Column:
    """JSON type of a variant: null, string, boolean, integer (whole number), number, object, array.

    ``1.0`` counts as an integer; strings and booleans are never numbers.
    """
    t = F.schema_of_variant(v)
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    as_double = F.try_variant_get(v, "$", "double")
    whole = as_double == F.floor(as_double)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(numeric & whole, "integer")
        .when(numeric, "number")
        .otherwise("other")
    )


def element_count(v: Column) -> Column:
    """Elements of an array or top-level keys of an object; NULL for a scalar."""
    t = json_type(v)
    return (
        F.when(t == "array", F.size(F.try_variant_get(v, "$", "array<variant>")))
        .when(t == "object", F.size(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))))
        .cast("bigint")
    )


def member_type(v: Column, path: str) -> Column:
    """JSON type name of the member at ``path`` (such as ``email`` or ``address.city``); ``VOID`` when null or absent."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant")), F.lit("VOID"))


def text_member(v: Column, path: str) -> Column:
    """The member at ``path`` when it is a string; else NULL."""
    return F.when(member_type(v, path) == "STRING", F.try_variant_get(v, f"$.{path}", "string"))


def text_or_missing(v: Column, paths: Sequence[str]) -> Column:
    """True when every member at ``paths`` is a string, null or absent."""
    return reduce(and_, [member_type(v, p).isin("STRING", "VOID") for p in paths])
