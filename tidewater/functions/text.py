"""String clean-up: Unicode-aware trimming, case folding, email shape."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped from both ends: ASCII white space plus every Unicode
# separator (U+00A0, U+2003, U+3000, ...). Spark's trim() only strips ' '.
# Given as characters, not as a pattern: matching a regular expression costs
# many times as much on the short texts of orders and customers.
_EDGE_WS = "".join(c for c in map(chr, range(0x3001)) if c in "\t\n\v\f\r" or unicodedata.category(c) in ("Zs", "Zl", "Zp"))

# The email rule of the platform: an '@' with a '.' somewhere after it
# (SQL LIKE pattern, so '@.' passes and 'a.b@c' fails).
EMAIL_SHAPE = "%@%.%"


def trim_ws(col: Column | str) -> Column:
    """Strip surrounding whitespace, including tabs and Unicode spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_EDGE_WS))


def clean_email(col: Column | str) -> Column:
    """Trimmed, lower-cased email text."""
    return F.lower(trim_ws(col))


def has_email_shape(col: Column | str) -> Column:
    """True/False/NULL: does the email contain an '@' followed later by a '.'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.like(EMAIL_SHAPE)
