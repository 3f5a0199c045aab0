"""Data-quality rules, referential checks and the reject table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import canonical_json
from tidewater.functions.text import has_email_shape
from tidewater.functions.time import as_of_literal
from tidewater.schemas import REJECTIONS


@dataclass(frozen=True)
class Rule:
    """A named check whose ``valid`` expression is true, false or NULL.

    NULL means the rule cannot tell (e.g. a missing email): such a row is not
    a violation, yet it does not pass a validity filter either.
    """

    label: str
    valid: Callable[[object], Column]


# Labels recorded in the reject table, one per rule.
NAME_MISSING = "name_missing"
EMAIL_INVALID = "email_invalid"
SIGNUP_IN_FUTURE = "signup_in_future"
CUSTOMER_NOT_FOUND = "customer_not_found"

CUSTOMER_RULES: tuple[Rule, ...] = (
    Rule(NAME_MISSING, lambda as_of: F.col("name").isNotNull() & (F.col("name") != "")),
    Rule(EMAIL_INVALID, lambda as_of: has_email_shape("email")),
    Rule(SIGNUP_IN_FUTURE, lambda as_of: F.col("signup_date") <= as_of_literal(as_of)),
)


def first_failure(rules: Sequence[Rule], as_of, unknown: str = "pass") -> Column:
    """Label of the first rule broken, or NULL when none is.

    ``unknown="reject"`` treats an undecidable rule as broken.
    """
    expr = None
    for rule in rules:
        v = rule.valid(as_of)
        broken = ~F.coalesce(v, F.lit(unknown == "pass"))
        expr = F.when(broken, F.lit(rule.label)) if expr is None else expr.when(broken, F.lit(rule.label))
    return expr


def all_pass(rules: Sequence[Rule], as_of) -> Column:
    """True only when every rule is decidably satisfied."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & F.coalesce(rule.valid(as_of), F.lit(False))
    return cond


def keep_valid(df: DataFrame, as_of, rules: Sequence[Rule] = CUSTOMER_RULES) -> DataFrame:
    """Rows passing every rule; NULL evidence fails."""
    return df.filter(all_pass(rules, as_of))


def violations(df: DataFrame, as_of, rules: Sequence[Rule] = CUSTOMER_RULES, unknown: str = "pass") -> DataFrame:
    """Rows breaking at least one rule, with ``error_reason`` = first broken."""
    return df.withColumn("error_reason", first_failure(rules, as_of, unknown)).filter(F.col("error_reason").isNotNull())


def with_parent(child: DataFrame, parent: DataFrame, on: str | Sequence[tuple[str, str]]) -> DataFrame:
    """Children whose key exists in the parent (semi join, never multiplies)."""
    return child.join(parent, _join_cond(child, parent, on), "left_semi").select(*child.columns)


def orphans(child: DataFrame, parent: DataFrame, on, null_aware: bool = False) -> DataFrame:
    """Children whose key has no parent (anti join).

    ``null_aware=True`` follows SQL ``NOT IN``: a NULL parent key makes every
    child's membership unknown, so nothing is returned.
    """
    cond = _join_cond(child, parent, on)
    out = child.join(parent, cond, "left_anti").select(*child.columns)
    if null_aware:
        pairs = _pairs(on)
        any_null = None
        for _, p in pairs:
            any_null = F.col(p).isNull() if any_null is None else any_null | F.col(p).isNull()
        # At most one row, so broadcasting it is bounded.
        flag = parent.filter(any_null).select(F.lit(1).alias("_null_parent")).limit(1)
        out = out.withColumn("_null_parent", F.lit(1)).join(F.broadcast(flag), "_null_parent", "left_anti").drop("_null_parent")
    return out


def unseen(new: DataFrame, existing: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose identity (NULL-safe) matches no existing row."""
    e = existing.select(*[F.col(c).alias(f"_e_{c}") for c in identity])
    cond = None
    for c in identity:
        part = new[c].eqNullSafe(e[f"_e_{c}"])
        cond = part if cond is None else cond & part
    return new.join(e, cond, "left_anti")


def union_rejections(*dfs: DataFrame) -> DataFrame:
    """Rejections of several entities as one reject-table DataFrame."""
    out = None
    for df in dfs:
        df = df.select(*REJECTIONS.fieldNames())
        out = df if out is None else out.unionByName(df)
    return out


def recorded_payloads(existing: DataFrame, table: str) -> DataFrame:
    """Key and canonical payload of a table's recorded rejections.

    Recorded text that does not parse equals no payload, least of all a missing one.
    """
    payload = F.when(F.col("rejected_payload").isNotNull(), F.coalesce(canonical_json("rejected_payload"), F.lit("")))
    return existing.filter(F.col("table_name") == table).select("record_key", payload.alias("rejected_payload"))


def quarantine_rules(
    conformed: DataFrame,
    existing: DataFrame,
    table: str,
    key: str,
    payload: Column,
    as_of,
    rules: Sequence[Rule] = CUSTOMER_RULES,
    rejected_at: Column | None = None,
) -> DataFrame:
    """New reject rows for rule violations, identified by (key, payload).

    Every conformed row is audited (not only the newest version). Payloads
    are canonical JSON text so key order or escaping never create a new
    rejection; rows already recorded for the table with the same key and
    payload (whatever their reason) are skipped.
    """
    stamp = as_of_literal(as_of) if rejected_at is None else rejected_at
    candidates = (
        violations(conformed.withColumn("_payload", payload), as_of, rules)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("record_key"),
            F.col("error_reason"),
            F.col("_payload").alias("rejected_payload"),
        )
        .distinct()
    )
    fresh = unseen(candidates, recorded_payloads(existing, table), ["record_key", "rejected_payload"])
    return fresh.withColumn("rejected_at", stamp).select(*REJECTIONS.fieldNames())


def quarantine_orphans(
    child: DataFrame,
    parent: DataFrame,
    existing: DataFrame,
    table: str,
    key: str,
    on,
    payload_cols: Sequence[str],
    as_of,
    reason: str = CUSTOMER_NOT_FOUND,
) -> DataFrame:
    """New reject rows for children without a parent, once per child key.

    A key already recorded for the table is never recorded again, so a later
    version of an orphan adds nothing; differing versions seen together are
    all recorded.
    """
    recorded = existing.filter(F.col("table_name") == table).select(F.col("record_key").alias(key)).distinct()
    candidates = orphans(child, parent, on).join(recorded, key, "left_anti")
    payload = F.to_json(F.struct(*[F.col(c) for c in payload_cols]), {"ignoreNullFields": "false"})
    return (
        candidates.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("record_key"),
            F.lit(reason).alias("error_reason"),
            payload.alias("rejected_payload"),
        )
        .distinct()
        .withColumn("rejected_at", as_of_literal(as_of))
    )


def _pairs(on) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    return [(p, p) if isinstance(p, str) else tuple(p) for p in on]


def _join_cond(child: DataFrame, parent: DataFrame, on):
    pairs = _pairs(on)
    if all(c == p for c, p in pairs):
        return [c for c, _ in pairs]
    cond = None
    for c, p in pairs:
        part = child[c] == parent[p]
        cond = part if cond is None else cond & part
    return cond
