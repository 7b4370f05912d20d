"""Tests that the pipeline from news and prices to forecasts avoids recomputation. All rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import read_csv_records
from tickertone.session import run_concurrently
from tickertone.sources.left_out import report_input_issues, reporting_left_out


def test_concurrent_steps_report_input_issues(spark, tmp_path):
    def make_reporting_step(input_name: str):
        return lambda: report_input_issues(
            spark.range(1).selectExpr(f"'{input_name}'", "'unreadable'", "id")
        )

    with reporting_left_out(spark, str(tmp_path)):
        run_concurrently(
            spark, make_reporting_step("news"), make_reporting_step("prices")
        )
    assert sorted(
        row["input"] for row in read_csv_records(tmp_path / "reports" / "left_out")
    ) == ["news", "prices"]
