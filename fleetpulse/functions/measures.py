"""Numeric readings that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number such as '45', '12.5' or '-1'.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def measure(c: str | Column) -> Column:
    """The number a reading's text denotes, or NULL for 'n/a', '', 'NaN' and NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
