"""Tests for the command-line interface."""

from datetime import date
from unittest import mock

import pytest

from burbuja import cli
from burbuja.jobs import find_jobs


def parse(command_line):
    return vars(cli.build_parser(find_jobs()).parse_args(command_line.split()))


def test_option_types_match_job_parameter_types():
    options = parse(
        "explain_revenue_change data --before 2023-01-01 2023-06-30 --n-slices 3"
    )
    assert (
        options["before"] == [date(2023, 1, 1), date(2023, 6, 30)]
        and options["n_slices"] == 3
    )
    assert "after" not in options
    assert parse("setup_warehouse data --replace-view")["replace_view"] is True


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse("--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_result_option_writes_parquet(spark, tiny, out_dir):
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(["top_municipalities", tiny, "--k", "1", "--result", out_dir])
    assert {row.sales_rank for row in spark.read.parquet(out_dir).collect()} == {1}
