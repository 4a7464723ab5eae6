"""Tests for the command-line interface."""

import pytest

from martwright.catalog import QUERIES
from martwright.cli import main
from martwright.storage import StoredTable
from tests.support.compare import rows


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert set(QUERIES) < {name for name, *description in entries if description}


def test_scheduled_job_requires_run_date_and_updates_target(spark, shop, target):
    shop.commission(1, 30, created_at="2022-03-01 00:00")
    args = [
        "run",
        "update_channel_day_mart",
        "--source",
        shop.deliver(),
        "--target",
        target,
    ]
    with pytest.raises(SystemExit):
        main(args)
    for run_date in ("2022-03-02", "2022-03-03"):
        main([*args, "--run-date", run_date])
    [output_dir] = StoredTable(spark, target).folders
    assert rows(spark.read.parquet(output_dir), "date", "cost") == [
        ("2022-03-01", "15.0000"),
        ("2022-03-02", "15.0000"),
    ]


def test_streaming_job_accepts_files_per_batch_option(spark, shop, capsys):
    shop.order("first")
    shop.order("second")
    source_dir = shop.deliver(files=2)
    main(
        [
            "run",
            "stream_current_orders",
            "--source",
            source_dir,
            "--files-per-batch",
            "1",
        ]
    )
    output = capsys.readouterr().out
    assert "first" in output and "second" in output


def test_run_date_is_required():
    with pytest.raises(SystemExit):
        main(["run", "monthly_commission", "--source", "anywhere"])


def test_rejects_invalid_run_date():
    with pytest.raises(SystemExit):
        main(
            ["run", "monthly_commission", "--source", "anywhere", "--run-date", "soon"]
        )
