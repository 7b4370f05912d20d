"""Streaming jobs for prices and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import prices, series
from tickertone.operators.series import EMA_CENTRES, RETURN_SERIES_KEYS, SMA_DAYS
from tickertone.plans.prices import QUARANTINE_SCHEMA
from tickertone.session import materialize, resolve_output_dir
from tickertone.sources.batches import AppendTable, UpsertTable
from tickertone.sources.schemas import DAILY_RETURNS, PRICE_QUOTES
from tickertone.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

_CLOSE = "struct<trade_date: date, loaded_at: timestamp, close_price: double>"
LATEST_SCHEMA = (
    "market string, trade_date date, close_price double, previous_date date, daily_return double, "
    f"closes array<{_CLOSE}>"
)
AVERAGES_SCHEMA = ", ".join(
    [
        "study string, market string, last_date date, n_days bigint",
        *(f"sma_{days} double" for days in SMA_DAYS),
        *(f"ema_{centre} double" for centre in EMA_CENTRES),
    ]
)


def stream_latest_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each market's latest close and return into `latest` as new and revised quotes arrive.

    Unparseable rows are written to `quarantine`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    latest_table = UpsertTable(
        spark, f"{output_root}/latest", LATEST_SCHEMA, ["market"]
    )
    quarantine_table = AppendTable(
        spark, f"{output_root}/quarantine", QUARANTINE_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(prices.read_quotes(batch_df))
        quarantine_table.write(prices.unreadable_quotes(parsed_df), batch_id)
        valid_df = prices.readable_quotes(parsed_df).dropna(
            subset=["trade_date", "close_price"]
        )
        closes_df = valid_df.selectExpr(
            "market", "array(struct(trade_date, loaded_at, close_price)) AS closes"
        )
        latest_table.merge(closes_df, prices.latest_closes, batch_id)

    run_stream(
        read_stream(spark, input_dir, PRICE_QUOTES, pace),
        write_batch,
        output_root,
        pace,
    )
    return latest_table.read().drop("closes")


def stream_return_averages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest moving averages of each return series into `averages`.

    Daily means are kept in streaming state and mirrored to `days`. A late or duplicate return can change
    any day, so each series affected by a micro-batch is recomputed from its daily history.
    """
    output_root = resolve_output_dir(spark, output_dir)
    days_table = UpsertTable(
        spark,
        f"{output_root}/days",
        DAILY_RETURNS.schema,
        [*RETURN_SERIES_KEYS, "obs_date"],
        RETURN_SERIES_KEYS,
    )
    averages_table = UpsertTable(
        spark, f"{output_root}/averages", AVERAGES_SCHEMA, RETURN_SERIES_KEYS
    )

    def write_batch(changed_days: DataFrame, batch_id: int) -> None:
        changed_days = materialize(changed_days)
        days_table.write(changed_days, batch_id)
        history = days_table.read(
            matching=changed_days.select(*RETURN_SERIES_KEYS).distinct()
        )
        averages_table.write(
            series.compute_latest_averages(history, RETURN_SERIES_KEYS, "daily_return"),
            batch_id,
        )

    daily_means = (
        read_stream(spark, input_dir, DAILY_RETURNS, pace)
        .dropna(subset=["obs_date", "daily_return"])
        .groupBy(*RETURN_SERIES_KEYS, "obs_date")
        .agg(F.expr("avg(daily_return) AS daily_return"))
    )
    run_stream(daily_means, write_batch, output_root, pace)
    return averages_table.read()
