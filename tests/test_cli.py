"""Tests for the command-line interface."""

import inspect

import pytest

from dwellmark.catalog import discover_jobs
from dwellmark.cli import main


def test_every_job_has_docstring_and_takes_spark_and_data_dir():
    for job in discover_jobs().values():
        assert inspect.getdoc(job)
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]


def test_prints_job_result(spark, small_tables, capsys):
    main(
        [
            "postal_code_extremes",
            "--data-dir",
            small_tables,
            "--top",
            "2",
            "--bottom",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("|top"), stdout.count("|bottom")) == (2, 1)


def test_write_option_saves_full_result(spark, small_tables, tmp_path):
    main(
        [
            "--show",
            "1",
            "--write",
            str(tmp_path / "result"),
            "postal_code_extremes",
            "--data-dir",
            small_tables,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 30
