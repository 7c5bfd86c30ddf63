"""Number expressions whose rounding must not depend on intermediate results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(col: str, places: int = 2) -> Column:
    """The mean of a decimal column, rounded once, halves away from zero.

    ``avg`` of a decimal already rounds to a few more digits, so rounding its result would round twice: 0.0049995 over
    0.005000 to 0.01.
    """
    return F.round(F.sum(col) / F.nullif(F.count(col), F.lit(0)), places)
