"""Column expressions shared by the operators (JVM-side, no UDFs)."""

from tidewater.functions.json import canonical_json, json_string_at
from tidewater.functions.masking import mask_email, mask_name
from tidewater.functions.text import EMAIL_SHAPE, clean_email, has_email_shape, trim_ws
from tidewater.functions.time import (
    as_of_literal,
    landing_day,
    landing_stamp,
    parse_instant,
    parse_order_time,
)

__all__ = [
    "EMAIL_SHAPE",
    "as_of_literal",
    "canonical_json",
    "clean_email",
    "has_email_shape",
    "json_string_at",
    "landing_day",
    "landing_stamp",
    "mask_email",
    "mask_name",
    "parse_instant",
    "parse_order_time",
    "trim_ws",
]
