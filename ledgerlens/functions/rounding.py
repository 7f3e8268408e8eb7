"""Rounding helpers.

Reports round half to even (0.125 -> 0.12), the rule of the sales reports.
Spark's ``round`` rounds half up, so every rounded output goes
through ``half_even``. Money is summed as decimals and rounded before it is
turned into a double, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column | str, places: int) -> Column:
    """Round half to even to ``places`` decimals and return a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, places).cast("double")


def money_to_double(col: Column | str) -> Column:
    """Exact decimal money as a double, for output columns."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
