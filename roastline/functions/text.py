"""Blank-padded text: trailing blanks removed, all-blank text as NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(col: str | Column) -> Column:
    """Remove trailing blanks; an empty or all-blank value becomes NULL.

    Inner and leading blanks are kept: barcodes contain inner spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.rtrim(c), F.lit(""))


def trimmed(col: str | Column) -> Column:
    """Remove blanks on both sides; an empty value becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))
