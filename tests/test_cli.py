import inspect
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tests.comparing import assert_matches_definition


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def parse_job_arguments(command: str) -> dict:
    return cli.build_job_kwargs(vars(cli.build_parser().parse_args(command.split())))


@pytest.mark.parametrize("name", JOBS)
def test_every_parameter_has_a_flag(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    for parameter in inspect.signature(JOBS[name]).parameters.keys() - {
        "spark",
        "pace",
        "template",
    }:
        assert f"--{parameter.replace('_', '-')}" in help_text


def test_result_is_written_or_printed(spark, small, target, capsys):
    cli.main(
        ["kpi_report", "--source", small, "--today", "2024-03-01", "--output", target]
    )
    assert_matches_definition(
        spark.read.parquet(f"{target}/kpi_report.parquet"), "kpi_report", small
    )
    cli.main(["mau", "--source", small, "--today", "2024-03-01", "--days", "7"])
    assert "|2024-02-23|2024-02-29|" in capsys.readouterr().out


def test_cli_does_not_use_hardcoded_date_defaults():
    assert parse_job_arguments("dau --source x")["today"] == date.today()
    assert (
        parse_job_arguments("refresh_from_changes --source x --target y")["stops"] == ()
    )
    with pytest.raises(SystemExit):
        parse_job_arguments("refresh_date_range --source x --namespace y")


@pytest.mark.parametrize("name", ["refresh_warehouse", "merge_todo_changes"])
def test_output_location_is_required(name):
    with pytest.raises(SystemExit):
        parse_job_arguments(f"{name} --source x")


def test_row_counts_replace_source_and_missing_source_exits_with_one_line_error(
    spark, target
):
    cli.main(["generate_list_csv", "--target", target, "--users", "3", "--lists", "10"])
    assert spark.read.csv(target, header=True).count() == 10
    with pytest.raises(
        SystemExit,
        match="generate_list_csv: this needs a source with the table app_users$",
    ):
        cli.main(["generate_list_csv", "--target", target, "--lists", "10"])
