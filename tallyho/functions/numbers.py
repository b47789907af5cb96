"""Numeric column expressions: parsing lookup text, link functions, log-densities."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, then optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Leading sign and digits of a plain decimal number: its value truncated toward zero.
INTEGER_PART = r"^[+-]?[0-9]+"
# Text that means "missing" in the lookups, besides anything that is not a number.
MISSING_TOKENS = ["NA", ""]

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number_text(c: Column | str) -> Column:
    """Trimmed text when it is a plain decimal number, else null (``NA`` and blanks too)."""
    t = F.trim(_col(c))
    return F.when(~t.isin(MISSING_TOKENS) & t.rlike(PLAIN_NUMBER), t)


def parse_double(c: Column | str) -> Column:
    """Lookup text parsed as a double; null for missing or malformed text."""
    return plain_number_text(c).try_cast("double")


def parse_whole(c: Column | str) -> Column:
    """Lookup text truncated toward zero to a long, without going through floating point."""
    return F.regexp_extract(plain_number_text(c), INTEGER_PART, 0).try_cast("long")


def as_integer(c: Column | str) -> Column:
    """A numeric column truncated toward zero; values that do not fit give null."""
    return _col(c).try_cast("double").try_cast("long")


def with_commas(c: Column | str) -> Column:
    """A number rounded half to even and written with a comma every three digits."""
    return F.format_number(F.bround(_col(c).cast("double"), 0), 0)


def inv_logit(c: Column | str) -> Column:
    """Inverse logit link, ``1 / (1 + exp(-x))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def softplus(c: Column | str) -> Column:
    """``ln(1 + exp(x))`` without overflow."""
    x = _col(c)
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def log_inv_logit(c: Column | str) -> Column:
    """``ln p`` for ``p = inv_logit(x)``, stable for large ``|x|``."""
    return -softplus(-_col(c))


def log1m_inv_logit(c: Column | str) -> Column:
    """``ln(1 - p)`` for ``p = inv_logit(x)``, stable for large ``|x|``."""
    return -softplus(_col(c))


def times_log(coef: Column, log_value: Column) -> Column:
    """``coef * log_value`` with the convention ``0 * ln 0 = 0``."""
    return F.when(coef == 0, F.lit(0.0)).otherwise(coef * log_value)


def log_factorial(c: Column | str) -> Column:
    """``ln(n!)`` for whole ``n >= 0``: exact below 21, Stirling's series above."""
    n = _col(c).cast("double")
    small = F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double"))
    stirling = (
        n * F.log(n)
        - n
        + F.lit(0.5) * F.log(F.lit(2.0 * math.pi) * n)
        + F.lit(1.0) / (F.lit(12.0) * n)
        - F.lit(1.0) / (F.lit(360.0) * F.pow(n, 3))
        + F.lit(1.0) / (F.lit(1260.0) * F.pow(n, 5))
        - F.lit(1.0) / (F.lit(1680.0) * F.pow(n, 7))
    )
    return F.when(n < 0, F.lit(None).cast("double")).when(n <= 20, small).otherwise(stirling)


def log_choose(n: Column | str, k: Column | str) -> Column:
    """``ln C(n, k)`` for whole ``0 <= k <= n``."""
    n, k = _col(n), _col(k)
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def poisson_log_pmf(x: Column | str, rate: Column | str) -> Column:
    """``x ln(rate) - rate - ln(x!)``."""
    x, rate = _col(x), _col(rate)
    return times_log(x, F.log(rate)) - rate - log_factorial(x)


def normal_log_pdf(x: Column | str, sd: Column | str) -> Column:
    """Log-density of a zero-mean normal given by its standard deviation."""
    x, sd = _col(x), _col(sd)
    return F.lit(-LOG_SQRT_2PI) - F.log(sd) - x * x / (F.lit(2.0) * sd * sd)


def uniform_log_pdf(x: Column | str, low: float, high: float) -> Column:
    """``ln(1 / (high - low))`` strictly inside ``(low, high)``, else minus infinity."""
    x = _col(x)
    return F.when((x > low) & (x < high), F.lit(-math.log(high - low))).otherwise(F.lit(float("-inf")))


def precision(sd: Column | str) -> Column:
    """``1 / sd^2``; null when ``sd`` is zero."""
    sd = _col(sd)
    return F.try_divide(F.lit(1.0), sd * sd)


def total(columns: list[Column]) -> Column:
    """Sum of column expressions."""
    return reduce(lambda a, b: a + b, columns)
