"""Value cleaning: NaN handling, range masking and clamping.

NaN compares greater than every number in Spark, so ``NaN > 0.3`` is true;
NaN is therefore turned into NULL before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the value is NaN, otherwise the value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def mask_range(c, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Keep values in the closed range [lo, hi]; NaN, NULL and outliers become NULL."""
    c = nan_to_null(c)
    return F.when(c.between(F.lit(lo), F.lit(hi)), c)


def clip_range(c, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Clamp values into [lo, hi]; NULL stays NULL and NaN becomes NULL.

    Written with ``when`` because ``greatest``/``least`` skip NULL operands and
    would turn a NULL into a bound.
    """
    c = nan_to_null(c)
    return (F.when(c < F.lit(lo), F.lit(lo))
             .when(c > F.lit(hi), F.lit(hi))
             .otherwise(c))
