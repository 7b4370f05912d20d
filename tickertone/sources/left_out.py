"""Report input that a job could not use, so that no data is dropped silently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession

from tickertone.session import resolve_output_dir
from tickertone.sources import folders
from tickertone.sources.sinks import write_report

_EMPTY_REPORT_SQL = "SELECT '' AS input, '' AS problem, 0L AS n_values WHERE false"

_input_issues: ContextVar[list[DataFrame] | None] = ContextVar("left_out", default=None)
_log = logging.getLogger(__name__)


def report_input_issues(issues_df: DataFrame) -> None:
    """Add (input, problem, n_values) rows to the active report, or log the first row if no report is active."""
    if (pending_issues := _input_issues.get()) is not None:
        pending_issues.append(issues_df)
    elif first_issue := issues_df.first():
        _log.warning("%s: %s", first_issue[0], first_issue[1])


@contextmanager
def reporting_left_out(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Write the input issues reported within this context to `reports/left_out`."""
    token = _input_issues.set([])
    try:
        yield
        if _input_issues.get() or folders.exists(
            spark, f"{output_dir}/reports/left_out"
        ):
            write_report(
                reduce(
                    DataFrame.union, _input_issues.get(), spark.sql(_EMPTY_REPORT_SQL)
                ).distinct(),
                output_dir,
                "left_out",
            )
    finally:
        _input_issues.reset(token)


def reports_left_out(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that takes an output folder so that it runs within `reporting_left_out`."""

    @wraps(job)
    def wrapper(
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        **options: object,
    ) -> DataFrame:
        output_root = resolve_output_dir(spark, output_dir)
        with reporting_left_out(spark, output_root):
            return job(spark, input_dir, output_root, **options)

    return wrapper
