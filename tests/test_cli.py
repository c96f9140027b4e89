"""Tests for the command-line interface."""

import csv

import pytest

from ledgerlake import TableStore, cli
from ledgerlake.jobs import all_jobs


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_writes_result(run, awkward, tmp_path):
    run(
        "top_customers_by_volume",
        awkward,
        "--n",
        3,
        "--result",
        tmp_path / "top",
        "--result-format",
        "csv",
    )
    (path,) = (tmp_path / "top").glob("*.csv")
    assert [
        row["volume_rank"] for row in csv.DictReader(path.read_text().splitlines())
    ] == ["1", "2", "3"]


def test_write_job_requires_output_path(run, spark, awkward, tmp_path):
    with pytest.raises(SystemExit):
        run("upsert_stock_quotes", awkward)
    run("upsert_stock_quotes", awkward, "--output", tmp_path)
    assert "stock_market" in TableStore(spark, tmp_path)
