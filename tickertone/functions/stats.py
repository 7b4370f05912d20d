"""Aggregate expressions for correlation and forecast errors that never divide by zero or yield NaN."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A series with a range below this tolerance is treated as constant, so its correlations are null.
CONSTANT_TOLERANCE = 1e-9


def _aggregate(expression: str, window: WindowSpec | None) -> Column:
    return F.expr(expression) if window is None else F.expr(expression).over(window)


def exact_if_constant(
    mean: Column, column: str, window: WindowSpec | None = None
) -> Column:
    """Return the column's exact value if it is constant, otherwise `mean`. Avoids rounding errors like 0.1 * 3 / 3."""
    min_value = _aggregate(f"min({column})", window)
    return F.when(
        min_value == _aggregate(f"max({column})", window), min_value
    ).otherwise(mean)


def is_non_constant(column: str, window: WindowSpec | None = None) -> Column:
    """Return whether the column varies within the group, or within `window` if given."""
    return (
        _aggregate(f"max({column})", window) - _aggregate(f"min({column})", window)
        >= CONSTANT_TOLERANCE
    )


def pearson(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Return Pearson's r of two non-null columns, or null if either is constant, where Spark's `corr` would fail."""
    stddev_product = _aggregate(f"stddev_pop({x})", window) * _aggregate(
        f"stddev_pop({y})", window
    )
    correlation = F.try_divide(
        _aggregate(f"covar_pop({x}, {y})", window), stddev_product
    )
    return F.when(
        is_non_constant(x, window) & is_non_constant(y, window),
        clamp(correlation, -1.0, 1.0),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the closed range [low, high]."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def correlation_strength(correlation: str = "correlation") -> Column:
    """Return the absolute correlation, rounded to nine decimals so floating-point noise does not affect rankings."""
    return F.round(F.abs(correlation), 9)


def error_metrics(actual: str, forecast: str) -> list[Column]:
    """Return the `n_days`, `mae`, `smape`, `rmse` and `r2` aggregates over rows where both values are non-null.

    A row where both are 0 contributes zero to SMAPE but is still counted. If the actuals are constant, R2 is 1
    for a perfect forecast and 0 otherwise. R2 is null for fewer than two rows.
    """
    abs_error = f"abs({actual} - {forecast})"
    paired_actual = f"if({forecast} IS NULL, NULL, {actual})"
    r2 = f"""
        CASE WHEN count({abs_error}) < 2 THEN NULL
             WHEN max({paired_actual}) = min({paired_actual}) THEN if(max({abs_error}) = 0, 1D, 0D)
             ELSE 1 - try_divide(avg({abs_error} * {abs_error}), var_pop({paired_actual})) END"""
    return [
        F.expr(f"count({abs_error}) AS n_days"),
        F.expr(f"avg({abs_error}) AS mae"),
        F.expr(
            f"200 * avg(if({abs_error} = 0, 0D, {abs_error} / (abs({actual}) + abs({forecast})))) AS smape"
        ),
        F.expr(
            f"greatest(sqrt(avg({abs_error} * {abs_error})), avg({abs_error})) AS rmse"
        ),
        F.expr(f"{r2} AS r2"),
    ]
