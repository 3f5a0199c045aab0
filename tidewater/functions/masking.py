"""Masks for personal data columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement for the hidden local part of an email, and for masked names.
MASK = "XXXXX"


def mask_email(col: Column | str) -> Column:
    """Hide the local part and keep the domain.

    NULL stays NULL; an address with exactly one '@' and text on both sides
    becomes ``XXXXX@<domain>``; anything else (including the empty string)
    becomes the lower-case hex SHA-256 of its UTF-8 bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    well_formed = c.rlike(r"^[^@]+@[^@]+$")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(well_formed, F.concat(F.lit(MASK + "@"), F.substring_index(c, "@", -1)))
        .otherwise(F.sha2(c, 256))
    )


def mask_name(col: Column | str) -> Column:
    """Replace a non-null name with ``XXXXX``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.lit(MASK))
