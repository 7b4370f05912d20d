"""Tests for jobs that read exported files or other jobs' outputs. All file contents are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from tests.odd_tables import make_response_body
from tests.support import assert_same_rows, read_csv_records, write_files
from tickertone import cli
from tickertone.jobs import JOBS
from tickertone.plans import ingestion, network
from tickertone.sources import folders
from tickertone.sources.schemas import (
    DAILY_RETURNS,
    DAILY_SENTIMENT,
    FILTER_KEYWORDS,
    MICRO_POSTS,
)
from tickertone.sources.tables import read_table
from tickertone.streaming.news import stream_ingest_articles, stream_news_filter

NEWS_FILES = {
    "GDELT_Crude Oil_2019-03-01_2023-03-01.csv": (
        "Link,Mobile Link,Title,Date\n"
        'a,,"Oil ""rises"", and\nrises",2021-03-01 10:00:00\n'
        'a,m,"Oil ""rises"", and\nrises",2021-03-01 11:00:00\n'
        "b,,Soil falls,2021-03-01 10:00:00\n"
        "c,,NA,2021-03-01 10:00:00\n"
    ),
    "googlenews_Café+1%.csv": '\ufeff"Title","x,y",Date,Link\r\n up\\down ,1,Yesterday,null\r\n',
    "Reddit_Gold_x.csv": "id,url,title,created_utc\n1,u,,1614556800.0\n2,v,Gold falls,1614556800000\n",
    "twitter_Gold.csv": "date,tweet,link\n2021-03-02,Gold rises,w\n",
    "gdelt_Gold.csv": "date,tweet,link\n2021-03-02,in the wrong layout,w\n",
    "RSS_Gold.csv": "Title,Date,Link\nof another feed,2021-03-01,z\n",
}


def run_cli(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_files_missing_required_columns_are_reported(spark, tmp_path, caplog):
    folder = write_files(tmp_path, {"notes.csv": "Remark\nnone\n"})
    with pytest.raises(ValueError, match="no CSV file"):
        network.link_counts(spark, folder)
    assert (
        network.link_counts(
            spark, write_files(tmp_path, {"links.csv": "A,B\nx,y\n"})
        ).count()
        == 2
    )
    assert "notes.csv" in caplog.text


def test_series_keys_are_parsed_from_file_paths(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "majors/Sentiment_GDELT_Crude Oil_2019.csv": "Date,Sentiment\n2021-03-01,0.25\nnever,NaN\n",
            "majors/Sentiment_GDELT_Crude Oil_2019_all.csv": "Title,Sentiment,Date,Link\nt,0.5,2021-03-01,l\n",
            "minors/daily_returns_Hang Seng.csv": "Date,Daily Return\n2021-03-01,-0.5\n",
        },
    )
    day = date(2021, 3, 1)
    assert_same_rows(
        read_table(spark, folder, DAILY_RETURNS), [("minors", "Hang Seng", day, -0.5)]
    )
    assert_same_rows(
        read_table(spark, folder, DAILY_SENTIMENT),
        [
            ("majors", "gdelt", "Crude Oil", "daily", day, 0.25),
            ("majors", "gdelt", "Crude Oil", "daily", None, None),
            ("majors", "gdelt", "Crude Oil", "all", day, 0.5),
        ],
    )


def test_ingests_responses_from_json_lines(spark, tmp_path):
    timestamps = dict.fromkeys(
        ["range_from", "range_to", "fetched_at"], "2021-03-01T00:00:00"
    )
    response = {
        "response_id": 1,
        "topic": "Gold",
        "strategy": "iterative",
        "body": make_response_body(2),
        **timestamps,
    }
    folder = write_files(
        tmp_path, {"landed.json": json.dumps(response), "notes.txt": "not a response"}
    )
    for job in (ingestion.ingest_articles, stream_ingest_articles):
        assert job(spark, folder).count() == 2


def test_network_export_writes_edges_nodes_and_quarantine(spark, tmp_path):
    write_files(tmp_path, {"All.csv": "A,B,Importance\nGold,Tin,-0.5\nGold,,1\n"})
    output_dir = tmp_path / "out"
    run_cli(
        spark,
        "network_export",
        "-i",
        tmp_path / "All.csv",
        "-o",
        output_dir,
        "--majors",
        "Gold",
        "FTSE",
    )
    assert read_csv_records(output_dir / "edges") == [
        {"from": "Gold", "to": "Tin", "Importance": "0.5"}
    ]
    assert sorted(
        record["id"] for record in read_csv_records(output_dir / "nodes")
    ) == ["FTSE", "Gold", "Tin"]
    assert len(read_csv_records(output_dir / "quarantine")) == 1


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__, "--help"])
    assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out
