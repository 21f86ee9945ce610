"""Exact rounding of ratios and means.

Reports show rates and averages rounded half away from zero. Spark's decimal
division keeps only a few decimal places, so dividing and then rounding can
round twice. These helpers round the exact quotient instead, with integral
division (``div``) on decimals, and never divide by zero.

Arguments are SQL expressions over the input columns, usually column names.
They must be exact: decimals, or integers passed through :func:`exact`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(expr: str) -> str:
    """SQL that widens an integral expression to a decimal, so scaling cannot overflow."""
    return f"CAST({expr} AS DECIMAL(30,0))"


def _rounded_quotient_sql(num: str, den: str, places: int) -> str:
    """SQL for round_half_up(num / den * 10^places) as an integer, sign included."""
    scale = 10**places
    return (
        f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
        f"((abs({num}) * {scale} * 2 + abs({den})) div (abs({den}) * 2))"
    )


def ratio_half_up(num: str, den: str, places: int) -> Column:
    """DOUBLE of num / den rounded half away from zero; NULL when den is 0 or NULL."""
    q = _rounded_quotient_sql(num, den, places)
    return F.expr(f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({q}) / {10**places} END").cast("double")


def mean_half_up(total: str, count: str, places: int = 2, precision: int = 22) -> Column:
    """DECIMAL(precision, places) of total / count rounded half away from zero.

    NULL when count is 0 or NULL, which is how an empty half-period shows.
    """
    q = _rounded_quotient_sql(total, count, places)
    unit = f"CAST({10.0 ** -places:.{places}f} AS DECIMAL({places + 1},{places}))"
    return F.expr(
        f"CASE WHEN coalesce({count}, 0) = 0 THEN NULL "
        f"ELSE CAST(CAST({q} AS DECIMAL(30,0)) * {unit} AS DECIMAL({precision},{places})) END"
    )


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Half-to-even rounding of a number, as the forecasting outputs use."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, places)
