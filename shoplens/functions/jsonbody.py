"""Reading app-log bodies: strict JSON parsing into a VARIANT and field access.

A body is usable when it parses as a JSON object. Parsing is strict: a leading
byte-order mark, single quotes, NaN or anything behind the object make it
invalid, while surrounding white space is allowed. Field values are returned as text, so a JSON number becomes
its decimal text and a JSON null becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def framed(body: Column) -> Column:
    """VARIANT ``[[body], hash of the body]``, NULL when that is no JSON.

    The parser stops behind the first complete value, so text behind a body would go
    unnoticed. The hash is at its place only if the frame closes where the body ends.
    """
    return F.try_parse_json(F.concat(F.lit("[["), body, F.lit("],"), F.xxhash64(body).cast("string"), F.lit("]")))


def framed_value(frame: Column, body: Column) -> Column:
    """The one value in a body's frame, NULL if the body is anything else."""
    alone = (F.coalesce(F.try_variant_get(frame, "$[1]", "bigint") == F.xxhash64(body), F.lit(False))
             & F.try_variant_get(frame, "$[0][1]", "variant").isNull())
    return F.when(alone, F.try_variant_get(frame, "$[0][0]", "variant"))


def _opens_object(body: Column) -> Column:
    return F.ltrim(body, F.lit(" \t\n\r")).startswith("{")


def is_object_text(body: Column, v: Column) -> Column:
    """Cheap object test for a parsed body: valid JSON whose first non-blank character is '{'."""
    return F.coalesce(v.isNotNull() & _opens_object(body), F.lit(False))


def framed_fields(body: Column, text_fields: list[str], variant_fields: list[str] = ()) -> Column:
    """The wanted top-level fields in one pass: text fields as text, others as VARIANT.

    The result is an array of the body's fields and, in the last element's ``_end``, the
    body's hash, which shows that the frame closes where the body ends (see :func:`framed`).
    """
    parts = [f"{n}:variant" for n in variant_fields] + [f"{n}:string" for n in text_fields]
    text = F.concat(F.lit("["), body, F.lit(',{"_end":'), F.xxhash64(body).cast("string"), F.lit("}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(text, f"array<struct<{','.join([*parts, '_end:bigint'])}>>", strict)


def fields_object(frame: Column, body: Column) -> Column:
    """The fields in a body's frame, NULL unless the body is one JSON object."""
    alone = (F.size(frame) == 2) & (F.try_element_at(frame, F.lit(2))["_end"] == F.xxhash64(body))
    return F.when(alone & _opens_object(body), F.try_element_at(frame, F.lit(1)))


def text_field(v: Column, name: str) -> Column:
    """Field ``name`` of a parsed object as text (numbers as decimal text)."""
    return F.try_variant_get(v, f"$.{name}", "string")


def stamped(v: Column, ts_ms: Column) -> Column:
    """JSON text of the object with key ``ts`` set to ``ts_ms`` as a JSON number.

    Every other key keeps its value and JSON type; a client ``ts`` is replaced.
    """
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), ts_ms.cast("variant"))))
