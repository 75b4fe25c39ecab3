"""Exact money and ratio arithmetic.

Money stays decimal until the last step.  A mean or a percentage is a ratio
a / b of an exact decimal and a count; rounding it half away from zero is done
with integer division, ``(2|a'| + b) div 2b`` where ``a'`` is ``a`` scaled to
the target number of places, so no intermediate rounding can move a value
across a half-way point however many rows a group has.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_round(numer: Column, denom: Column, places: int, denom_scale: int = 0) -> Column:
    """``numer / denom`` rounded half away from zero to ``places``, as double.

    ``numer`` is an exact number with at most ``places + denom_scale``
    decimals (a decimal sum or an integer); ``denom`` an exact number with at
    most ``denom_scale`` decimals, usually a count.  Null when either is null
    or ``denom`` is 0.
    """
    a = (numer * F.lit(10 ** (places + denom_scale))).cast("decimal(38,0)")
    d = (denom * F.lit(10 ** denom_scale)).cast("decimal(38,0)")
    q = _int_div(F.abs(a) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((a < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(10 ** places)).cast("double")


def pct(part: Column, whole: Column, places: int = 1) -> Column:
    """Percentage ``100 * part / whole`` rounded half away from zero."""
    return ratio_round(part.cast("decimal(38,0)") * 100, whole, places)


def money_double(amount: Column, places: int = 2) -> Column:
    """An exact decimal amount rounded half away from zero, as double."""
    return F.round(amount, places).cast("double")


def exact_mean(values: Column, places: int = 2) -> Column:
    """Aggregate: exact mean of a decimal or integer column, rounded."""
    return ratio_round(F.sum(values), F.count(values), places)
