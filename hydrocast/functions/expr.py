"""Small expression helpers shared by the equation modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v: Column | float | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def poly(x: Column | str, *coefs: float | Column) -> Column:
    """c0 + c1*x + c2*x^2 + ... in Horner form."""
    x = col(x)
    acc = lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + lit(c)
    return acc


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL where den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
