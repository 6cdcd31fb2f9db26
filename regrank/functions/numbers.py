"""Number parsing and exact decimal metrics.

The published extracts write numbers in several ways: grouped decimals with a
comma (``1.234,56``), plain comma decimals (``4,5``), integral text with a
trailing ``.0`` and blank or ``NA`` counts.  The parsers are deliberately not
interchangeable (the grouped parser reads ``12.34`` as 1234).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regrank.functions.text import _c, blank_to_null, null_token_to_null


def parse_count(col: str | Column, dtype: str = "bigint") -> Column:
    """Integer count: trimmed; '', 'NA', 'N/A', 'null' (any case) -> NULL."""
    return null_token_to_null(col).cast(dtype)


def parse_integral(col: str | Column, dtype: str = "int") -> Column:
    """Integral number text such as '12' or '12.0'; blank -> NULL."""
    return blank_to_null(col).cast("decimal(38,6)").cast(dtype)


def parse_grouped_decimal(col: str | Column, dtype: str = "decimal(10,2)") -> Column:
    """'1.234,56' -> 1234.56: every '.' deleted, then ',' -> '.'."""
    t = blank_to_null(col)
    return F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).cast(dtype)


def parse_comma_decimal(col: str | Column, dtype: str = "decimal(10,6)") -> Column:
    """',' -> '.' only, so '4,5' and '4.5' both read 4.5."""
    t = blank_to_null(col)
    return F.replace(t, F.lit(","), F.lit(".")).cast(dtype)


def rate_per_million(numerator: str | Column, denominator: str | Column) -> Column:
    """round(n * 1,000,000 / d, 2) in exact decimal arithmetic, half away from zero.

    NULL unless d > 0.  Dividing by the long column (not by a small literal)
    keeps 22 fractional digits before the final rounding, so the result is
    exact for any realistic count; the type is decimal(27,2).
    """
    n = _c(numerator).cast("decimal(18,2)")
    d = _c(denominator)
    return F.when(d > 0, F.round(n / d * F.lit(1000000), 2))


def ratio_per_million_of_sums(total: str, base: str) -> Column:
    """round(total * 1,000,000 / base, 2), exact, NULL unless base > 0 (decimal(31,2)).

    Computed in integers as hundredths = (2 * total * 10^8 + base) div (2 * base),
    which is round-half-up of the exact quotient for non-negative totals.
    A decimal division would keep only about ten fractional digits of the
    quotient before the final rounding.
    """
    t = f"CAST(`{total}` AS DECIMAL(38,0))"
    b = f"CAST(`{base}` AS DECIMAL(38,0))"
    hundredths = F.expr(f"(2 * {t} * 100000000 + {b}) div (2 * {b})")
    return F.when(F.col(f"`{base}`") > 0,
                  (hundredths.cast("decimal(29,0)") / F.lit(100)).cast("decimal(31,2)"))


def exact_mean(col: str | Column, scale: int, dtype: str) -> Column:
    """Mean of the non-NULL values rounded half-up, computed as sum / count.

    Spark's avg() on decimals rounds to a fixed scale before a second rounding
    can be applied; sum / count keeps enough digits that rounding to ``scale``
    places happens once.  NULL over no values.
    """
    c = _c(col)
    return F.round(F.sum(c) / F.count(c), scale).cast(dtype)
