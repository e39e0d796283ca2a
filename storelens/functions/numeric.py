"""Exact ratios, rounded half away from zero.

Spark divides integers in floating point and keeps only six fractional
digits of a wide decimal quotient, so ``round(a / b, k)`` can round twice or
land on the wrong side of a tie. These helpers compute

    ratio(n, d, k) = sign(n / d) * floor((2 * |n| * 10^k + |d|) / (2 * |d|)) / 10^k

with an exact integral division (``div``), which is the quotient rounded half
away from zero to ``k`` places. The result is ``DECIMAL(38, k)`` and NULL when
the divisor is 0 or NULL, or when the dividend is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def ratio(n, d, scale: int) -> Column:
    """``n / d`` rounded half away from zero to ``scale`` places."""
    n, d = _col(n), _col(d)
    step = 10**scale
    divisor = F.when(d != 0, F.abs(d) * 2)
    whole = F.call_function("div", F.abs(n) * (2 * step) + F.abs(d), divisor)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    exact = signed.cast("decimal(38,0)")
    if scale:
        exact = exact / F.lit(step)
    return exact.cast(f"decimal(38,{scale})")


def pct(n, d, scale: int = 2) -> Column:
    """``100 * n / d`` as an exact percentage with ``scale`` places."""
    return ratio(_col(n) * 100, d, scale)


def ratio_text(n: str, d: str, scale: int) -> str:
    """:func:`ratio` as Spark SQL text, for views."""
    whole = f"((abs({n}) * {2 * 10**scale} + abs({d})) div nullif(abs({d}) * 2, 0))"
    signed = f"cast(if(({n} < 0) <> ({d} < 0), -{whole}, {whole}) AS decimal(38,0))"
    return f"cast({signed} / {10**scale} AS decimal(38,{scale}))"


def pct_text(n: str, d: str, scale: int = 2) -> str:
    """:func:`pct` as Spark SQL text."""
    return ratio_text(f"({n} * 100)", d, scale)


def ratio_sql(n: str, d: str, scale: int, n_scale: int = 0, d_scale: int = 0) -> str:
    """The same exact ratio as DuckDB SQL text, for reference queries.

    ``n_scale``/``d_scale`` are the decimal places of the operands, which are
    lifted to HUGEINT so every step is integer arithmetic.
    """
    ni = f"CAST(({n}) * {10**n_scale} AS HUGEINT)"
    di = f"CAST(({d}) * {10**d_scale} AS HUGEINT)"
    num = f"(2 * abs({ni}) * {10 ** (scale + d_scale)} + abs({di}) * {10**n_scale})"
    den = f"(2 * abs({di}) * {10**n_scale})"
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({sign} * ({num} // {den}) AS DECIMAL(38,0)) * {unit} "
        f"AS DECIMAL(38,{scale})) END)"
    )


def pct_sql(n: str, d: str, scale: int = 2, n_scale: int = 0, d_scale: int = 0) -> str:
    """DuckDB SQL text of :func:`pct`."""
    return ratio_sql(f"100 * ({n})", d, scale, n_scale, d_scale)
