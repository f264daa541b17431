"""Numeric helpers that must agree bit for bit with NumPy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """rint(x * 10^d) / 10^d: rounds halves to even on the scaled double.

    This matches NumPy's ``round`` on doubles, unlike ``round`` (half up on
    the decimal value) or ``bround``.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def fixed_decimals(c, digits: int) -> Column:
    """Text of the double with ``digits`` decimals, correctly rounded; NULL stays NULL.

    ``format_number`` rounds the exact binary value half-to-even, which is
    what C's printf does; its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), digits), ",", "")


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
