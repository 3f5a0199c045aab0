"""Column classification, masking by role and masking inside JSON payloads.

Tags travel with a column as ``StructField.metadata`` (they survive Parquet
and aliasing). A policy gives each role clear, masked or denied access to a
tagged column. This is a projection a reader applies, not a security
boundary: enforce access in the catalog or storage layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import variant_text
from tidewater.functions.masking import mask_email, mask_name
from tidewater.functions.text import clean_email

TAG_KEY = "sensitivity_tag"

# How a masked column of each tag is rendered.
MASKS = {
    "pii_email": mask_email,
    "pii_name": mask_name,
}


class AccessDenied(PermissionError):
    """Raised when a role's policy denies a column it reads."""


def tag_columns(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach a sensitivity tag to each named column's metadata."""
    for name, tag in tags.items():
        if name in df.columns:
            meta = dict(df.schema[name].metadata)
            meta[TAG_KEY] = tag
            df = df.withMetadata(name, meta)
    return df


def column_tags(df: DataFrame) -> dict[str, str]:
    """Tags currently attached to the columns of ``df``."""
    return {f.name: f.metadata[TAG_KEY] for f in df.schema.fields if TAG_KEY in f.metadata}


def table_rules(policies: DataFrame, table: str, columns: list[str], role: str | None = None) -> list:
    """Policy rows of one table (and role) for the given columns.

    At most one row per (role, column), so the result is bounded by the
    table's width and safe to bring to the driver to build a projection.
    """
    cond = (F.col("table_name") == table) & F.col("column_name").isin(columns)
    if role is not None:
        cond = cond & (F.col("role") == role)
    return policies.filter(cond).select("role", "column_name", "tag", "access").collect()


def tags_from_policies(policies: DataFrame, table: str, columns: list[str]) -> dict[str, str]:
    return {r["column_name"]: r["tag"] for r in table_rules(policies, table, columns)}


def read_with_policy(df: DataFrame, table: str, role: str, policies: DataFrame) -> DataFrame:
    """``df`` as ``role`` may read it: clear, masked, or refused when denied.

    Columns without a rule read clear. The tag of the rule (or the column's
    metadata) selects the mask; tags are kept on the output columns.
    """
    rules = {r["column_name"]: r for r in table_rules(policies, table, df.columns, role)}
    denied = [c for c, r in rules.items() if r["access"] == "denied"]
    if denied:
        raise AccessDenied(f"role {role!r} may not read {table}.{', '.join(sorted(denied))}")
    meta_tags = column_tags(df)
    cols = []
    for name in df.columns:
        rule = rules.get(name)
        if rule is not None and rule["access"] == "masked":
            tag = rule["tag"] or meta_tags.get(name)
            mask = MASKS.get(tag)
            if mask is None:
                raise AccessDenied(f"no mask for tag {tag!r} of {table}.{name}")
            cols.append(mask(F.col(name)).alias(name, metadata={TAG_KEY: tag}))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def _entries(value: Column) -> Column:
    """A JSON object's entries; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _replaced(value: Column, path: tuple[str, ...], text: Column) -> Column:
    """The variant ``value`` with the value at ``path``, which must exist, replaced by ``text``."""
    if not path:
        return text.cast("variant")
    inside = lambda key, entry: F.when(key == path[0], _replaced(entry, path[1:], text)).otherwise(entry)
    return F.to_variant_object(F.transform_values(_entries(value), inside))


def mask_payload_email(payload: Column, apply: Column) -> Column:
    """Payload JSON with ``fields.email.stringValue`` masked where ``apply`` (trimmed, lower-cased, then the email mask).

    Payloads that do not parse become NULL; all others keep their JSON value.
    """
    value = F.try_parse_json(payload)
    email = variant_text(F.try_variant_get(value, "$.fields.email.stringValue", "variant"))
    masked = _replaced(value, ("fields", "email", "stringValue"), mask_email(clean_email(email)))
    return F.when(value.isNotNull(), F.when(apply & email.isNotNull(), F.to_json(masked)).otherwise(payload))
