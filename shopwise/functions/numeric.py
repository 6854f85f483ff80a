"""Exact rounding of ratios.

Business percentages are rounded half away from zero on the exact ratio of
two integers. Rounding a double (or a decimal quotient already cut to a few
places) can land on the wrong side of a half, so the quotient here is taken
with integer arithmetic on ``decimal(38, 0)``: for ``d > 0``,
``round(n / d, p) = sign(n) * floor((2 |n| 10^p + d) / (2 d)) / 10^p``.
Everything stays a JVM expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, places: int, times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``places`` places.

    ``num`` and ``den`` must hold whole numbers. The result is a double;
    it is NULL when either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_WHOLE) * F.lit(times).cast(_WHOLE)
    d = _col(den).cast(_WHOLE)
    scale = F.lit(10 ** places).cast(_WHOLE)
    a = F.lit(2).cast(_WHOLE) * F.abs(n) * scale + F.abs(d)
    b = F.lit(2).cast(_WHOLE) * F.abs(d)
    steps = ((a - a % b) / b).cast(_WHOLE)
    signed = steps * F.signum(n).cast(_WHOLE) * F.signum(d).cast(_WHOLE)
    value = (signed / scale).cast(f"decimal(38,{max(places, 1)})").cast("double")
    return F.when(d != 0, value)


def half_even_ratio(num, den, places: int = 0) -> Column:
    """``num / den`` rounded half to even, for whole-number inputs; NULL on 0."""
    n = _col(num).cast(_WHOLE)
    d = _col(den).cast(_WHOLE)
    scale = F.lit(10 ** places).cast(_WHOLE)
    two = F.lit(2).cast(_WHOLE)
    top = F.abs(n) * scale
    bottom = F.abs(d)
    rest = top % bottom
    low = ((top - rest) / bottom).cast(_WHOLE)
    up = (two * rest > bottom) | ((two * rest == bottom) & (low % two == 1))
    steps = (low + F.when(up, 1).otherwise(0)).cast(_WHOLE)
    signed = steps * F.signum(n).cast(_WHOLE) * F.signum(d).cast(_WHOLE)
    value = (signed / scale).cast(f"decimal(38,{max(places, 1)})").cast("double")
    return F.when(d != 0, value)


def signed_amount(kind, amount, credit: str = "deposit") -> Column:
    """Ledger amount with its direction: credits add, everything else subtracts.

    A NULL amount counts as 0.
    """
    value = F.coalesce(_col(amount).cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(_col(kind) == credit, value).otherwise(-value)
