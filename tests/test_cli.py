"""CLI tests that simulate a new Spark application for each command."""

import csv
from unittest.mock import patch
from uuid import uuid4

import pytest

from cabledger.analyses import ANALYSES
from cabledger.cli import build_parser, main
from cabledger.models.store import MODELS
from cabledger.ready_made import QUERIES
from tests.rows import (
    write_landing_file,
    to_local_path,
    make_route_trip,
    table_rows,
    trip,
    values,
)


@pytest.fixture
def run(spark, warehouse):
    """Return a CLI runner for the test warehouse that simulates a new application on each call."""

    def run_command(*args):
        warehouse_args = [
            "--warehouse",
            str(warehouse.root),
            "--database",
            f"cli_{uuid4().hex}",
        ]
        return main([*map(str, args), *warehouse_args])

    return run_command


@pytest.fixture
def result_of(spark, run, folder):
    def run_and_read_output(*args):
        output_dir = folder / uuid4().hex
        assert run(*args, "--save", output_dir) == 0
        return values(spark.read.parquet(str(output_dir)), "*")

    return run_and_read_output


@pytest.fixture
def zone_csv(folder):
    to_local_path(folder / "zones.csv").write_text(
        "LocationID,Borough,Zone\n1,Hill,A\n2,Dale,B\n"
    )
    return folder / "zones.csv"


@pytest.mark.parametrize(
    "words", ["--input a --output b", "--input a --output b --year-month 2024-6"]
)
def test_transform_rejects_missing_or_malformed_month(words):
    with pytest.raises(SystemExit) as exc_info:
        main(["transform", *words.split()])
    assert exc_info.value.code == 2


def test_pipeline_steps_run_individually(run, result_of, landing, folder, zone_csv):
    write_landing_file(
        landing, "2024-01", [trip(), trip(fare_amount=20.0), trip(fare_amount=-1.0)]
    )
    month_args = ["--year-month", "2024-01"]
    cleaned_dir = str(folder / "cleaned")
    assert (
        main(
            ["transform", "--input", str(landing), "--output", cleaned_dir, *month_args]
        )
        == 0
    )
    audit_rows = result_of(
        "audit-load", "--cleaned", cleaned_dir, "--first=2024-01", "--last=2024-02"
    )
    assert audit_rows == [(2024, 1, 2, 1), (2024, 2, 0, 0)]
    assert run("load", "--cleaned", cleaned_dir, *month_args) == 0
    assert result_of("report", "editions") == [("2024-01", None, 2, 30)]
    assert run("seed", "--csv", zone_csv) == run("build") == run("check") == 0
    assert result_of("report", "busiest_pickup_zones") == [("Hill", "A", 2, 15)]
    assert run("delete", *month_args) == 0
    assert result_of("report", "trips_per_month") == []
    assert run("build", "--stale") == 0
    assert result_of("report", "vendor_tips") == []


def test_warehouse_ingestion_and_maintenance_commands(
    run, result_of, landing, zone_csv
):
    write_landing_file(landing, "2024-01", [trip(), trip(minutes=0)])
    assert (
        run("refresh", "--input", landing, "--date", "2024-01-01", "--zones", zone_csv)
        == 0
    )
    write_landing_file(
        landing, "2024-02", [trip("2024-02-02 10:00:00"), trip(fare_amount=11.0)]
    )
    for command in ("watch", "quarantine", "merge-late"):
        assert run(command, "--input", landing) == 0
    assert run("add-column", "district_fee", "double") == run("compact") == 0
    assert (
        run("backfill", "--input", landing, "--first", "2024-01", "--last", "2024-02")
        == 0
    )
    assert [row[1:] for row in result_of("report", "stock")] == [(3, 2, 30), (1, 1, 15)]
    reasons = result_of("sql", "SELECT reason FROM quarantined_trips")
    assert reasons == [("duration",), ("wrong_month",)]
    jobs = result_of("sql", "SELECT job FROM run_log WHERE status = 'passed'")
    assert jobs == [("backfill",), ("run_arrivals",), ("run_month",)]


def test_failed_check_returns_exit_code_1(spark, run, warehouse):
    warehouse.trips.append(table_rows(spark, [trip(total_amount=None)]))
    assert (run("build"), run("check")) == (0, 1)


def test_custom_checks_apply_until_dropped(spark, run, result_of, warehouse):
    warehouse.trips.append(
        table_rows(spark, [trip(), trip(vendor_id=6), trip(vendor_id=None)])
    )
    assert run("add-check", "stg_yellow_trips", "vendor_id") == 0
    assert run("add-check", "stg_yellow_trips", "vendor_id", "--values", 1, 2) == 0
    assert run("add-check", "stg_yellow_trips", "vendor") == 2
    assert run("check") == 1
    failed_checks = result_of(
        "sql", "SELECT check_name, failures FROM check_results WHERE NOT passed"
    )
    assert failed_checks == [("accepted_values", 1), ("not_null", 1)]
    assert run("drop-checks", "stg_yellow_trips", "vendor_id") == run("check") == 0


def test_csv_output_preserves_quotes_commas_and_whitespace(run, folder):
    statement = """SELECT ' The "Old" Gate, Upper ' AS zone"""
    assert run("sql", statement, "--save", folder / "out", "--format", "csv") == 0
    (file,) = to_local_path(folder / "out").glob("*.csv")
    lines = file.read_text(encoding="utf-8").splitlines()
    assert list(csv.reader(lines)) == [["zone"], [' The "Old" Gate, Upper ']]


def test_invalid_input_returns_exit_code_2_and_logs_reason(run, landing, caplog):
    assert run("refresh", "--input", landing, "--date", "2024-05-01") == 2
    assert "yellow_tripdata_2024-05.parquet has not landed" in caplog.text
    assert run("predict", "duration") == 2
    assert "has not been trained" in caplog.text
    assert run("sql", "SELECT nothing FROM fct_trips") == 2


def test_invalid_input_does_not_overwrite_existing_data(
    spark, run, result_of, warehouse, zone_csv
):
    warehouse.trips.append(table_rows(spark, [trip()]))
    assert run("seed", "--csv", zone_csv) == 0
    to_local_path(zone_csv).write_text("LocationID;Borough;Zone\n1;Shore;A\n")
    assert run("seed", "--csv", zone_csv) == run("load", "--year-month", "2024-01") == 2
    assert (
        run("backfill", "--input", f"{zone_csv}s", "--first=2024-01", "--last=2024-01")
        == 2
    )
    assert result_of("sql", "SELECT pu_borough FROM stg_yellow_trips") == [("Hill",)]


def test_nonexistent_warehouse_is_rejected_and_not_created(folder):
    assert main(["check", "--warehouse", str(folder / "wharehouse")]) == 2
    assert folder.names() == []


def test_unexpected_error_returns_exit_code_3(run):
    with patch(
        "cabledger.plans.checking.check_marts", side_effect=OSError("disk gone")
    ):
        assert run("check") == 3


def test_reports_apply_options_and_cleaning_rules(
    spark, run, result_of, warehouse, zone_csv
):
    trips = (
        [make_route_trip(1, 2)] * 2
        + [make_route_trip(2, 1)]
        + [make_route_trip(2, 1, minutes=90)] * 2
    )
    warehouse.trips.append(table_rows(spark, trips))
    assert run("rules", "--max-minutes", 60) == run("restate", "--csv", zone_csv) == 0
    assert result_of("report", "top_zone_pairs", "--top", 1) == [("A", "B", 2, 15)]


@pytest.mark.parametrize("model", MODELS)
def test_saved_model_scores_a_later_month(
    spark, run, result_of, warehouse, zone_csv, model
):
    warehouse.trips.append(
        table_rows(spark, [trip()] * 25 + [make_route_trip(1, 99, "2024-02-02")])
    )
    assert (
        run("seed", "--csv", zone_csv)
        == run("train", model, "--months", "2024-01")
        == 0
    )
    (scored_row,) = result_of("predict", model, "--months", "2024-02")
    assert 99 in scored_row


def test_stream_resumes_across_runs(result_of, landing):
    for month, rows_read in (("2024-01", [1]), ("2024-02", [1, 1])):
        (landing / f"file_month={month}").make_folder()
        write_landing_file(landing / f"file_month={month}", month, [trip()])
        rates = result_of("stream", "reject_rate_alerts", "--feed", landing)
        assert [rate[2] for rate in rates] == rows_read


def test_predefined_query_runs_without_warehouse(spark, awkward_archive, capsys):
    assert main(["query", "borough_fares", "--archive", awkward_archive]) == 0
    assert "|Hill " in capsys.readouterr().out


def test_every_report_and_query_prints_help(capsys):
    parser = build_parser()
    for command, names in (("report", ANALYSES), ("query", QUERIES)):
        for args in ([], [command], *([command, name] for name in names)):
            with pytest.raises(SystemExit) as exc_info:
                parser.parse_args([*args, "--help"])
            assert exc_info.value.code == 0 and "usage:" in capsys.readouterr().out
