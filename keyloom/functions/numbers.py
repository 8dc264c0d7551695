"""Number parsing expressions for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_double(text: Column) -> Column:
    """Decimal text to double after trimming spaces.

    Empty, null and non-numeric text give null; so do ``NaN`` and infinities,
    which are not finite numbers. ``'0'`` gives 0.0.
    """
    trimmed = F.trim(text)
    # plain decimal notation with optional sign, fraction and exponent
    numeric = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(numeric, trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
