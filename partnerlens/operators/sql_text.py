"""Building blocks for the DuckDB reference queries that test the operators.

The reference queries restate, in plain SQL over the same tables, what an
operator computes; the tests run both and compare. Money is carried as whole
cents (HUGEINT) so that every ratio and mean is rounded exactly once.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """Whole cents of a money expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def ratio_half_up(num: str, den: str, places: int) -> str:
    """DOUBLE num / den rounded half away from zero; NULL when den is 0."""
    s = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST("
        f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
        f"((abs({num}) * {s} * 2 + abs({den})) // (abs({den}) * 2)) AS DOUBLE) / {s} END)"
    )


def mean_cents_half_up(total_cents: str, count: str) -> str:
    """DECIMAL(22,2) mean of a cents total over a count, rounded half up; NULL if empty."""
    q = (
        f"(CASE WHEN ({total_cents}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({total_cents}) + ({count})) // (2 * ({count})))"
    )
    return (
        f"(CASE WHEN coalesce({count}, 0) = 0 THEN NULL ELSE "
        f"CAST(CAST({q} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END)"
    )


def month_of(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"
