"""End-to-end tests for the CLI commands."""

import json

import pytest

from sendtally.cli import JOBS, main
from sendtally.plans.warehouse import CATALOGUE, DETAILS, FACTS, LATEST_TIMES, REPORT
from sendtally.queries.statements import statement
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture
def inputs(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def command(warehouse, capsys):
    def run_command(*args):
        main([*map(str, args), "--warehouse", warehouse.root])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_empty_tables_and_emits_log_entry(
    command, warehouse, inputs, tmp_path, name
):
    warehouse.ensure_tables([CATALOGUE, DETAILS, FACTS])
    job, input_tables, options = JOBS[name]
    (tmp_path / "upload.json").write_text("{}")
    option_values = {
        "day": "2022-06-01",
        "run_date": "2022-06-03",
        "days": "2022-06-01/2022-06-02",
    }
    option_values |= {"path": tmp_path / "upload.json", "campaign_id": "c"}
    args = [
        f"--{opt.replace('_', '-')}={option_values[opt]}"
        for opt in options
        if opt in option_values
    ]
    *_, log_entry = command(
        name, *args, *(["--inputs", inputs] if input_tables else [])
    )
    assert log_entry["job"] == job.__name__


def test_report_is_preserved_when_fact_table_is_missing(command, warehouse, inputs):
    command("adopt", "stored_report", f"{inputs}/stored_report.parquet")
    count_before = warehouse[REPORT].read().count()
    with pytest.raises(FileNotFoundError, match="campaign_analytics"):
        command("report", "--inputs", inputs, "--replace")
    assert warehouse.reopened()[REPORT].read().count() == count_before


def test_sql_reads_a_copied_table_and_the_report_by_name(
    spark, command, inputs, tmp_path
):
    command(
        "adopt", "campaign_analytics", f"{inputs}/campaign_analytics.parquet", "--copy"
    )
    [log_entry] = command("report", "--inputs", inputs, "--days", "2022-06-01")
    sql = "FROM stored_report SEMI JOIN campaign_analytics USING (date)"
    command("sql", sql, "--output", tmp_path / "rows")
    assert spark.read.parquet(str(tmp_path / "rows")).count() == log_entry["rows"] > 0


def test_ensure_tables_creates_named_table_then_remaining_tables(command):
    assert command("ensure-tables", "campaign_analytics") == [
        {"created": ["campaign_analytics"]}
    ]
    assert command("ensure-tables") == [{"created": ["campaign_analytics_push"]}]


def test_stream_processes_available_data_and_terminates(
    spark, command, warehouse, inputs, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(f"{inputs}/detail_responses.parquet").write.parquet(landing_dir)
    command(
        "stream",
        "latest-times",
        "--landing",
        landing_dir,
        "--checkpoint",
        tmp_path / "progress",
    )
    expected = run_duckdb_sql(inputs, statement("stream_advance_timestamps"))
    assert_same_rows(warehouse[LATEST_TIMES].read().toArrow(), expected)


def test_query_validates_and_applies_parameters(spark, inputs, tmp_path):
    query_args = [
        "query",
        "filter_date",
        "--inputs",
        inputs,
        "--output",
        str(tmp_path / "rows"),
    ]
    with pytest.raises(SystemExit, match="it has: day"):
        main([*query_args, "--set", "date=2022-06-02"])
    main([*query_args, "--set", "day=2022-06-02"])
    date_rows = (
        spark.read.parquet(str(tmp_path / "rows")).select("date").distinct().collect()
    )
    assert [str(row.date) for row in date_rows] == ["2022-06-02"]
