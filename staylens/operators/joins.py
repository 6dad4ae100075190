"""Join conditions that several plans share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def casefold_equals(left: Column, right: Column) -> Column:
    """Case-insensitive equality without trimming; NULL never matches."""
    return F.lower(left) == F.lower(right)
