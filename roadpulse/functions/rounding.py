"""Rounding rules as Spark column expressions.

Published figures are rounded half to even after scaling: ``rint(x * 10**d) /
10**d``.  For the ratios of counts behind most figures this rounds the exact
rational value correctly (3/160 = 0.01875 gives 0.0188), which rounding the
binary value of the double would not.

Browser-side rules round halves towards +infinity: ``floor(x + 0.5)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column | str, decimals: int) -> Column:
    """Scale by ``10**decimals``, round half to even, scale back."""
    x = F.col(x) if isinstance(x, str) else x
    scale = F.lit(float(10**decimals))
    return F.rint(x * scale) / scale


def round_half_even_py(x: float | None, decimals: int) -> float | None:
    """The same rule for a Python float."""
    if x is None:
        return None
    scale = float(10**decimals)
    return float(round(x * scale)) / scale


def round_half_up_int(x: Column | str) -> Column:
    """``floor(x + 0.5)`` as an int: the browser rule for whole numbers."""
    x = F.col(x) if isinstance(x, str) else x
    return F.floor(x + F.lit(0.5)).cast("int")


def clamp01(x: Column) -> Column:
    """``min(max(x, 0), 1)``; null stays null (Spark's greatest/least skip nulls)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    )
