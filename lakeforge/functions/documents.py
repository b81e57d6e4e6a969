"""JSON document expressions over Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: Column | str) -> Column:
    """Variant of a JSON text; NULL when it does not parse or repeats a key in one object.

    The parser stops after the first value, so the text is read inside an object and inside an
    array: anything after the value breaks at least one of them.
    """
    t = _col(text)
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(alone.isNotNull(), F.try_variant_get(inside, "$.v", "variant"))


def array_elements(doc: Column | str) -> Column:
    """The document as ``array<variant>``; NULL when it is not a JSON array."""
    return F.try_variant_get(_col(doc), "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(value)).startswith("OBJECT"), F.lit(False))


def field(value: Column | str, path: str, type_name: str = "string") -> Column:
    """Typed value at a JSON path; missing keys, JSON null and failed casts give NULL."""
    return F.try_variant_get(_col(value), path, type_name)


def has_value(value: Column | str, path: str) -> Column:
    """True when the path exists and holds something other than JSON null."""
    v = F.try_variant_get(_col(value), path, "variant")
    return F.coalesce(v.isNotNull() & ~F.is_variant_null(v), F.lit(False))


def holds_string(value: Column | str, path: str) -> Column:
    """True when the path holds a JSON string."""
    v = F.try_variant_get(_col(value), path, "variant")
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def holds_integer(value: Column | str, path: str) -> Column:
    """True when the path holds a JSON integer."""
    v = F.try_variant_get(_col(value), path, "variant")
    return F.coalesce(F.schema_of_variant(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                      F.lit(False))


def json_text(value: Column | str, path: str) -> Column:
    """JSON text of the sub-document at a path (keys sorted, numbers normalised)."""
    return F.to_json(F.try_variant_get(_col(value), path, "variant"))
