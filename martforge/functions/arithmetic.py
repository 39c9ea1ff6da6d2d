"""Exact decimal ratios and date keys.

Spark divides decimals at a limited scale, which can round twice. ``round_ratio``
states a ratio rounded to two places as integer arithmetic on exact values, so the
quotient is rounded exactly once, half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative integral decimal by a positive one, exactly."""
    a, b = a.cast(_INT), b.cast(_INT)
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_ratio(num, den, input_scale: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """round(num / den, 2), half away from zero, from exact inputs; NULL when den is 0 or NULL.

    ``num`` and ``den`` must be exact numbers with at most ``input_scale`` decimals
    (money, counts or day spans). Both are scaled to integers, then the rounded
    quotient in hundredths is ``sign * floor((2|100 n| + |d|) / (2|d|))``.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    factor = F.lit(10 ** input_scale).cast(_INT)
    n = (num * factor).cast(_INT) * F.lit(100).cast(_INT)
    d = (den * factor).cast(_INT)
    an, ad = F.abs(n), F.abs(d)
    hundredths = _int_div(an * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    result = (signed * F.lit(Decimal("0.01"))).cast(out_type)
    return F.when(d.isNotNull() & (d != 0), result)


def date_key(c) -> Column:
    """Integer yyyymmdd key of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
