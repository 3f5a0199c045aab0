"""JSON helpers: canonical text and typed-value extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_json(col: Column | str) -> Column:
    """Compact JSON text with keys sorted at every level, NULL if unparseable.

    Two documents that are equal as JSON values (any key order, escaped or
    literal Unicode) give the same text, so the text can serve as an identity.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(F.try_parse_json(c))


def json_string_at(col: Column | str, path: str) -> Column:
    """Text at a JSON path when it is a JSON string, else NULL.

    Objects, arrays, numbers and booleans give NULL, unlike get_json_object.
    """
    c = F.col(col) if isinstance(col, str) else col
    return variant_text(F.try_variant_get(F.try_parse_json(c), path, "variant"))


def variant_text(v: Column) -> Column:
    """Text of a variant that is a JSON string; NULL for any other kind of value."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
