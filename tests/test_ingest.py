"""Tests for the ingestion pipeline, from landed files to validated marts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabledger.months import Month
from cabledger.plans import ingest
from cabledger.plans.checking import check_marts
from cabledger.plans.load import LoadReport, audit_folders, load_months
from cabledger.plans.publish import build_marts
from cabledger.plans.rejects import merge_out_of_month_trips, quarantine_files
from cabledger.plans.transform import transform_file, transform_files
from cabledger.schema import STAGING_COLUMNS, BASE_TRIP_SCHEMA
from cabledger.sources.cleaned import write_cleaned_month
from cabledger.sources.landing import LandedFile
from tests.rows import (
    make_arrow_table,
    rename_to_source_columns,
    list_data_files,
    make_df,
    write_landing_file,
    to_local_path,
    table_rows,
    trip,
    trips_in,
    values,
    make_zones_df,
)

JANUARY, FEBRUARY, MARCH = Month(2024, 1).through(Month(2024, 3))


def count_rows_by_month(warehouse):
    return dict(warehouse.trips.read_partitions().groupBy("month").count().collect())


def test_transform_reports_row_counts_and_writes_snappy_with_microsecond_timestamps(
    landing, folder
):
    write_landing_file(
        landing,
        JANUARY,
        [trip(), trip(), trip(fare_amount=-1.0), *trips_in(FEBRUARY, 2)],
    )
    report = transform_file(landing, folder / "cleaned", LandedFile(JANUARY))
    assert (report.rows_read, report.rows_kept, report.rows_removed) == (5, 2, 3)
    (file,) = to_local_path(folder).glob("cleaned/year=2024/month=1/*.parquet")
    metadata = pq.read_metadata(file)
    assert (metadata.num_rows, metadata.num_columns) == (2, 21)
    assert metadata.row_group(0).column(0).compression == "SNAPPY"
    assert metadata.schema.to_arrow_schema().field(
        "pickup_datetime"
    ).type == pa.timestamp("us")


@pytest.mark.parametrize("corrected", [[], [trip(passenger_count=0.0)]])
def test_file_without_valid_rows_clears_only_its_own_partition(
    landing, folder, corrected
):
    months = [JANUARY, FEBRUARY]
    cleaned_dir = folder / "cleaned"
    for month in months:
        write_landing_file(landing, month, trips_in(month, 2))
    transform_files(landing, cleaned_dir, map(LandedFile, months))
    write_landing_file(landing, JANUARY, corrected)
    assert transform_file(
        landing, cleaned_dir, LandedFile(JANUARY)
    ).rows_removed == len(corrected)
    to_local_path(cleaned_dir / FEBRUARY.folder / "notes.txt").write_text("not trips")
    assert values(audit_folders(cleaned_dir, [*months, MARCH]), "*") == [
        (2024, 1, 0, 0),
        (2024, 2, 2, 1),
        (2024, 3, 0, 0),
    ]


def test_transform_rejects_missing_files_and_invalid_schemas(landing, folder):
    def run_transform():
        transform_file(landing, folder / "cleaned", LandedFile(JANUARY))

    def drop_fare(table):
        return table.drop_columns("fare_amount")

    def replace_fare_with_string(table):
        return drop_fare(table).append_column("fare_amount", [["9"]])

    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2024-01.parquet"):
        run_transform()
    write_landing_file(landing, JANUARY, [trip()], drop_fare)
    with pytest.raises(ValueError, match="lacks the required column fare_amount"):
        run_transform()
    write_landing_file(landing, JANUARY, [trip()], replace_fare_with_string)
    with pytest.raises(ValueError, match="fare_amount as string"):
        run_transform()


def test_months_with_different_schemas_load_together(landing, warehouse):
    def apply_schema_drift(table):
        passenger_counts = table.column("passenger_count").cast(pa.int64())
        base_table = table.drop_columns(["passenger_count", "extra"])
        return base_table.add_column(0, "PASSENGER_COUNT", passenger_counts)

    write_landing_file(landing, JANUARY, [trip(extra=1.0)])
    write_landing_file(
        landing,
        FEBRUARY,
        trips_in(FEBRUARY, 1, passenger_count=2.0),
        apply_schema_drift,
    )
    assert ingest.ingest_new_revisions(warehouse, landing) == [JANUARY, FEBRUARY]
    assert values(warehouse.trips.read(), "passenger_count", "extra") == [
        (1.0, 1.0),
        (2.0, None),
    ]


def write_schema_variants(output_dir, table):
    """Write three Parquet files with different schemas.

    Row 0 lacks a column, row 1 has different column names, order and types, and row 2 has an
    extra column.
    """
    retyped_table = table[1:2].set_column(
        3, "passenger_count", table["passenger_count"][1:2].cast("int64")
    )
    parts = [
        table[:1].drop_columns("congestion_surcharge"),
        retyped_table.rename_columns(
            [name.upper() for name in retyped_table.column_names]
        ).select(range(18, -1, -1)),
        table[2:].append_column(
            "received_at", pa.array([1], pa.timestamp("us", "UTC"))
        ),
    ]
    to_local_path(output_dir).mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(part, to_local_path(output_dir) / f"part-{index}.parquet")


@pytest.mark.parametrize("is_landed", [True, False])
def test_directory_with_mixed_schemas_loads_without_data_loss(
    landing, warehouse, is_landed
):
    trips = [
        trip(passenger_count=count, congestion_surcharge=2.5)
        for count in (1.0, 2.0, 3.0)
    ]
    table = make_arrow_table(trips, BASE_TRIP_SCHEMA)
    file = LandedFile(JANUARY)
    if is_landed:
        write_schema_variants(landing / file.name, rename_to_source_columns(table))
        transform_file(landing, warehouse.cleaned, file)
        for part in to_local_path(warehouse.cleaned / JANUARY.folder).glob("*.parquet"):
            assert pq.read_schema(part).field("received_at").type == pa.timestamp(
                "us", "UTC"
            )
    else:
        write_schema_variants(warehouse.cleaned / JANUARY.folder, table)
    load_months(warehouse.trips, warehouse.cleaned, [JANUARY])
    actual = values(
        warehouse.trips.read(), "int(passenger_count)", "congestion_surcharge"
    )
    assert actual == [(1, None), (2, 2.5), (3, 2.5)]


def test_batch_ingest_reports_row_counts_per_file(landing, warehouse):
    write_landing_file(landing, JANUARY, [trip(), trip(), trip(fare_amount=None)])
    write_landing_file(landing, FEBRUARY, [])
    write_landing_file(landing, MARCH, [trip()])
    files = [LandedFile(month) for month in (JANUARY, FEBRUARY, MARCH)]
    reports = ingest.ingest_files(warehouse, landing, files)
    counts = [(report.transform.rows_read, report.rows_loaded) for report in reports]
    assert counts == [(3, 2), (0, 0), (1, 0)] and count_rows_by_month(warehouse) == {
        1: 2
    }
    with pytest.raises(ValueError, match="two editions of one month"):
        ingest.ingest_files(
            warehouse, landing, [LandedFile(JANUARY), LandedFile(JANUARY, 1)]
        )


def test_load_overwrites_or_appends(spark, warehouse):
    write_cleaned_month(
        table_rows(spark, [trip()] * 4).repartition(1), warehouse.cleaned, JANUARY
    )
    for append, expected_count in ((False, 4), (True, 8), (False, 4)):
        reports = load_months(
            warehouse.trips, warehouse.cleaned, [JANUARY, FEBRUARY], append
        )
        assert reports == [LoadReport(JANUARY, 4, 1), LoadReport(FEBRUARY, 0, 0)]
        assert count_rows_by_month(warehouse) == {1: expected_count}


def test_load_rejects_partition_with_out_of_month_pickups(spark, warehouse):
    warehouse.trips.append(table_rows(spark, [trip()]))
    write_cleaned_month(
        table_rows(spark, trips_in(FEBRUARY, 2)), warehouse.cleaned, JANUARY
    )
    with pytest.raises(ValueError, match="2 pickups outside 2024-01"):
        load_months(warehouse.trips, warehouse.cleaned, [JANUARY, FEBRUARY])
    assert count_rows_by_month(warehouse) == {1: 1}


def test_only_newer_revision_overwrites_month(landing, warehouse):
    arrivals = [("_rev2", 2, 2), ("", 5, 2), ("_rev10", 1, 1), ("_rev3", 3, 1)]
    for revision_suffix, input_count, expected_count in arrivals:
        write_landing_file(
            landing, f"2024-01{revision_suffix}", trips_in(JANUARY, input_count)
        )
        ingest.ingest_new_revisions(warehouse, landing)
        assert count_rows_by_month(warehouse) == {1: expected_count}
    assert ingest.ingest_new_revisions(warehouse, landing) == []
    ingest.unload_month(warehouse, JANUARY)
    assert ingest.ingest_new_revisions(warehouse, landing) == [JANUARY]


def test_staging_view_reflects_source_tables_and_is_not_materialized(spark, warehouse):
    assert warehouse.publish_staging().columns == list(STAGING_COLUMNS)
    view_name = f"{warehouse.database}.stg_yellow_trips"
    for borough in ("Hill", "Dale"):
        warehouse.trips.replace_months(
            table_rows(spark, [trip(), trip(minutes=0)]), [JANUARY]
        )
        warehouse.zones.overwrite(make_zones_df(spark, [(1, borough, "A")]))
        assert values(spark.table(view_name), "pu_borough") == [borough]
    assert spark.catalog.getTable(view_name).tableType == "VIEW"


def test_incremental_rebuild_matches_full_rebuild(spark, warehouse):
    warehouse.zones.overwrite(make_zones_df(spark))
    warehouse.trips.append(
        table_rows(spark, [trip(), *trips_in(FEBRUARY, 2), *trips_in(MARCH, 3)])
    )
    build_marts(warehouse)
    marts = (warehouse.facts, warehouse.summary)
    january_files = [list_data_files(table, JANUARY.folder) for table in marts]
    changed_months = [FEBRUARY, MARCH]
    warehouse.trips.replace_months(
        table_rows(spark, trips_in(MARCH, 4, vendor_id=2)), changed_months
    )
    build_marts(warehouse, changed_months)
    assert [list_data_files(table, JANUARY.folder) for table in marts] == january_files
    incremental_results = [values(table.read(), "*") for table in marts]
    build_marts(warehouse)
    assert [values(table.read(), "*") for table in marts] == incremental_results
    assert values(warehouse.summary.read(), "trip_count") == [1, 4]


def test_failed_check_fails_run_but_retains_tables_and_results(spark, warehouse):
    warehouse.trips.append(table_rows(spark, [trip(), trip(total_amount=None)]))
    build_marts(warehouse)
    report = check_marts(warehouse)
    assert not report.passed and "not_null on fct_trips.total_amount (1 rows)" in str(
        report
    )
    assert warehouse.facts.read().count() == 2
    failed_checks_df = warehouse.sql(
        "SELECT * FROM check_results WHERE passed = :ok", {"ok": False}
    )
    assert values(failed_checks_df, "column_name") == ["total_amount"]
    assert spark.catalog.currentDatabase() == "default"


def test_quarantining_a_file_again_replaces_only_its_rows(spark, warehouse):
    invalid_trips = [
        trip(minutes=0),
        trip(passenger_count=0.0),
        trip(file_month="2024-02"),
    ]
    assert (
        quarantine_files(warehouse, make_df(spark, invalid_trips), [JANUARY, FEBRUARY])
        == 3
    )
    quarantine_files(warehouse, make_df(spark, [trip(), trip(minutes=0)]), [JANUARY])
    quarantined_rows = values(warehouse.quarantine.read(), "file_month", "reason")
    assert quarantined_rows == [("2024-01", "duration"), ("2024-02", "wrong_month")]


def test_merge_out_of_month_trips_is_idempotent(spark, warehouse):
    warehouse.trips.append(table_rows(spark, [trip(tip_amount=None)] * 2))
    duplicate_trip, late_trip = (
        trip(file_month="2024-02", tip_amount=tip) for tip in (None, 1.0)
    )
    landed_df = make_df(
        spark,
        [
            duplicate_trip,
            late_trip,
            late_trip,
            trip("2009-01-01 00:00:00", file_month="2024-02"),
        ],
    )
    for expected in ((2, 3, 1, 15, 3), (3, 3, 0, 0, 3)):
        report_df = merge_out_of_month_trips(warehouse, landed_df, [JANUARY, FEBRUARY])
        assert values(report_df.drop("trip_month"), "*") == [expected]
