"""Daily time series in long format: calendar alignment, gap filling, smoothing, lags and moving averages.

Raw rows are first reduced to one per series and day using partial aggregation. All subsequent windows are
bounded by the calendar length, regardless of the number of raw rows in a series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.functions.stats import exact_if_constant
from tickertone.functions.times import Calendar
from tickertone.operators.skew import repartition_for_compute

RETURN_SERIES_KEYS = ["study", "market"]
SENTIMENT_SERIES_KEYS = ["study", "feed", "market"]

SMOOTHING_DAYS = 3
SMA_DAYS = (10, 20, 30, 50)
# Centres of mass c, not spans: a value k days old has the weight (c / (c + 1)) ** k.
EMA_CENTRES = (20, 50)

# A value this old has a relative weight below 1e-50, and weights over twice this period still fit in a double.
EMA_MEMORY_DAYS = 6000


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def aggregate_daily(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_rows` and the mean of non-null values per series and date, including null and out-of-range dates."""
    mean = exact_if_constant(F.avg(value_col), value_col)
    return df.groupBy(*keys, "obs_date").agg(
        mean.alias(value_col), F.expr("count(*) AS n_rows")
    )


def compute_daily_means(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Compute the mean per series and calendar day, omitting days without a value."""
    return aggregate_daily(
        df.filter(calendar.contains()).filter(f"{value_col} IS NOT NULL"),
        keys,
        value_col,
    ).drop("n_rows")


def compute_daily_means_keep_empty(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Like `compute_daily_means`, but keep series that have no values."""
    return aggregate_daily(
        _with_placeholders(df, value_col, calendar), keys, value_col
    ).drop("n_rows")


def _with_placeholders(df: DataFrame, value_col: str, calendar: Calendar) -> DataFrame:
    """Replace invalid rows with a null value on the last calendar day, as filtering could drop an entire series."""
    is_valid = calendar.contains() & F.col(value_col).isNotNull()
    obs_date = F.when(is_valid, F.col("obs_date")).otherwise(
        F.expr(f"DATE '{calendar.end}'")
    )
    return df.withColumns(
        {"obs_date": obs_date, value_col: F.when(is_valid, F.col(value_col))}
    )


def align_to_calendar(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Return one row per series and calendar day, with the daily mean of `value_col` and its `backfilled` value."""
    return expand_to_calendar(
        compute_daily_means_keep_empty(df, keys, value_col, calendar),
        keys,
        value_col,
        calendar,
    )


def expand_to_calendar(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Like `align_to_calendar`, for daily aggregates. Explode each row over the preceding gap to avoid a join."""
    window = series_window(keys)
    gap_start = f"coalesce(previous_date + 1, DATE '{calendar.start}')"
    gap_end = f"if(next_date IS NULL, DATE '{calendar.end}', obs_date)"
    return (
        repartition_for_compute(daily_df, *keys)
        .select(
            "*",
            F.lag("obs_date").over(window).alias("previous_date"),
            F.lead("obs_date").over(window).alias("next_date"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(unix_date({gap_start}), unix_date({gap_end}))) AS day",
        )
        .selectExpr(
            *keys,
            "date_from_unix_date(day) AS obs_date",
            f"if(day = unix_date(obs_date), {value_col}, NULL) AS {value_col}",
            f"if(day <= unix_date(obs_date), {value_col}, NULL) AS backfilled",
        )
    )


def smooth(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    calendar: Calendar,
    window_days: int = SMOOTHING_DAYS,
) -> DataFrame:
    """Align each series and add `smoothed`, its trailing mean, and `filled`, that mean back- then forward-filled."""
    window = series_window(keys)
    forward_filled = F.last("smoothed", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        align_to_calendar(df, keys, value_col, calendar)
        .withColumn(
            "smoothed", F.avg(value_col).over(window.rowsBetween(1 - window_days, 0))
        )
        # The first mean after a gap covers a single value, so it equals the backfilled value.
        .withColumn("filled", F.coalesce("smoothed", "backfilled", forward_filled))
        .drop("backfilled")
    )


def shift_dates(df: DataFrame, calendar: Calendar, lag_days: int) -> DataFrame:
    """Shift dates forward by `lag_days`. Dates outside the calendar before or after the shift become null."""
    if lag_days < 0:
        raise ValueError(f"the lag must not be negative, but is {lag_days}")
    is_in_range = f"obs_date BETWEEN DATE '{calendar.start}' AND DATE '{calendar.end - timedelta(lag_days)}'"
    return df.withColumn(
        "obs_date", F.expr(f"if({is_in_range}, obs_date + {lag_days}, NULL)")
    )


def with_moving_averages(
    aligned_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    calendar: Calendar,
    lag_days: int,
) -> DataFrame:
    """Add the moving averages `sma_n` and `ema_c` to aligned series, lagged by `lag_days`.

    A simple moving average is null unless every day in its window has a value. It is computed from short
    block sums that are shared across all window lengths.
    """
    window = series_window(keys)
    block_days = math.gcd(*SMA_DAYS)
    trailing = window.rowsBetween(1 - block_days, 0)
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)

    unlagged = {
        "block_sum": F.when(
            F.count(value_col).over(trailing) == block_days,
            F.sum(value_col).over(trailing),
        )
    }
    emas = {
        f"ema_{centre}": _exponential_mean(keys, value_col, centre, calendar)
        for centre in EMA_CENTRES
    }
    lagged = {}
    for days in SMA_DAYS:
        block_sums = [
            F.lag("block_sum", lag_days + offset).over(window)
            for offset in range(0, days, block_days)
        ]
        lagged[f"sma_{days}"] = sum(block_sums[1:], block_sums[0]) / days
    for centre in EMA_CENTRES:
        unlagged[f"ema_{centre}"] = exact_if_constant(
            F.last(f"ema_{centre}", True).over(cumulative), value_col, cumulative
        )
        lagged[f"ema_{centre}"] = F.lag(f"ema_{centre}", lag_days).over(window)
    return (
        aligned_df.withColumns(emas)
        .withColumns(unlagged)
        .withColumns(lagged)
        .select(*aligned_df.columns, *lagged)
    )


def _exponential_mean(
    keys: Sequence[str], value_col: str, centre: int, calendar: Calendar
) -> Column:
    """Compute the EMA on each day that has a value, as the ratio of two running sums with growing weights.

    The sums reset in blocks of twice `EMA_MEMORY_DAYS` to keep the weights from overflowing. There are two sets
    of blocks, offset by half a block, and each day uses the one that provides the longer history.
    """
    day = calendar.day_number()
    memory_days = EMA_MEMORY_DAYS
    means = []
    for offset in range(0, min(calendar.n_days, 2 * memory_days), memory_days):
        block_keys = (
            [F.floor((day + offset) / (2 * memory_days))]
            if calendar.n_days > memory_days
            else []
        )
        window = (
            Window.partitionBy(*keys, *block_keys)
            .orderBy("obs_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        days_from_midpoint = (day + offset) % (2 * memory_days) - memory_days
        weight = F.when(
            F.col(value_col).isNotNull(),
            F.pow(F.lit(1 + 1 / centre), days_from_midpoint),
        )
        mean = F.sum(F.col(value_col) * weight).over(window) / F.sum(weight).over(
            window
        )
        means.append(
            F.when(
                F.col(value_col).isNotNull()
                & ((days_from_midpoint >= 0) | (day < memory_days)),
                mean,
            )
        )
    return F.coalesce(*means)


def pack_series(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Collect each series into one row of parallel arrays: calendar indices, `days`, and non-null `values`."""
    point = F.when(
        F.col(value_col).isNotNull(),
        F.struct(calendar.day_number().alias("day"), value_col),
    )
    points_df = daily_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return points_df.selectExpr(
        *keys, "points.day AS days", f"points.{value_col} AS values"
    )


def pack_smoothed(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Apply `pack_series` to the trailing means of series with one row per date, without filling gaps.

    Each value is replicated to the days whose window includes it, so sparse series are never densified.
    """
    target_dates = ", ".join(f"obs_date + {offset}" for offset in range(SMOOTHING_DAYS))
    replicated_df = (
        _with_placeholders(
            repartition_for_compute(daily_df, *keys), value_col, calendar
        )
        .withColumn("obs_date", F.expr(f"explode(array({target_dates}))"))
        .filter(calendar.contains())
    )
    return pack_series(
        aggregate_daily(replicated_df, keys, value_col), keys, value_col, calendar
    )


def compute_latest_averages(
    daily_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the moving averages of each series as of its latest date, using observed days without filling gaps."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("obs_date"))
    sma_exprs = [
        f"if(count(*) < {n}, NULL, avg(if(place <= {n}, {value_col}, NULL))) AS sma_{n}"
        for n in SMA_DAYS
    ]
    weights = {centre: f"pow({centre} / {centre + 1}, age)" for centre in EMA_CENTRES}
    ema_exprs = [
        f"sum({value_col} * {weight}) / sum({weight}) AS ema_{c}"
        for c, weight in weights.items()
    ]
    return (
        daily_df.withColumn("place", F.row_number().over(latest_first))
        .withColumn(
            "age", F.datediff(F.first("obs_date").over(latest_first), "obs_date")
        )
        .groupBy(*keys)
        .agg(
            *map(
                F.expr,
                [
                    "max(obs_date) AS last_date",
                    "count(*) AS n_days",
                    *sma_exprs,
                    *ema_exprs,
                ],
            )
        )
    )


def build_quality_report(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, calendar: Calendar
) -> DataFrame:
    """Report null, out-of-range, duplicate and missing dates per series, given the output of `aggregate_daily`."""
    day = F.when(calendar.contains(), calendar.day_number())
    max_preceding_gap = "max(valued_day - coalesce(previous_day, -1) - 1)"
    trailing_gap = f"{calendar.n_days - 1} - coalesce(max(valued_day), -1)"
    return (
        daily_df.withColumns(
            {"day": day, "valued_day": F.when(F.col(value_col).isNotNull(), day)}
        )
        .withColumn(
            "previous_day",
            F.max("valued_day").over(
                series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(if(obs_date IS NULL, n_rows, 0)) AS n_undated"),
            F.expr(
                "sum(if(obs_date IS NOT NULL AND day IS NULL, n_rows, 0)) AS n_outside"
            ),
            F.expr("count_if(day IS NOT NULL AND n_rows > 1) AS n_repeated_days"),
            F.expr(f"{calendar.n_days} - count(valued_day) AS n_missing_days"),
            F.expr(
                f"bigint(greatest({max_preceding_gap}, {trailing_gap})) AS longest_gap"
            ),
            F.expr("count(valued_day) = 0 AS unfillable"),
        )
    )
