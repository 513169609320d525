"""Tests for month-partitioned tables: writes, partition replacement, schema evolution and compaction."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.plans.compaction import compact, compact_trips
from cabledger.schema import TRIPS_SCHEMA
from cabledger.sources.warehouse import Warehouse, drop_scratch_warehouses
from tests.rows import at, list_data_files, to_local_path, table_rows, trip, values
from tests.stops import interrupt_partition_swap

DECEMBER = Month(2023, 12)
JANUARY = Month(2024, 1)
LAST_OF_DECEMBER = trip("2023-12-31 23:59:59.999999", fare_amount=1.0)
FIRST_OF_JANUARY = trip("2024-01-01 00:00:00", fare_amount=2.0)
UNDATED = trip(pickup_datetime=None, fare_amount=3.0)


@pytest.fixture
def table(spark, warehouse):
    warehouse.trips.append(
        table_rows(spark, [LAST_OF_DECEMBER, FIRST_OF_JANUARY, UNDATED])
    )
    return warehouse.trips


def read_fares(table, months=None):
    return values(table.read(months), "fare_amount")


def test_reopened_table_reads_existing_partitions(table, open_warehouse):
    reopened_table = open_warehouse().trips
    assert reopened_table.read().dtypes == list(TRIPS_SCHEMA.items())
    assert read_fares(reopened_table) == [1, 2, 3]
    assert read_fares(reopened_table, [JANUARY, None]) == [2, 3]


def test_rejects_database_bound_to_another_warehouse(folder):
    for _ in range(2):
        Warehouse(folder / "first house", "contested")
    with pytest.raises(ValueError, match="already stands for .*first house"):
        Warehouse(folder / "second house", "contested")


def test_every_column_has_catalog_comment(spark, warehouse):
    marts = (warehouse.facts, warehouse.summary)
    for table in (warehouse.trips, warehouse.zones, warehouse.quarantine, *marts):
        comments = {
            row[0]: row.comment for row in spark.sql(f"DESCRIBE {table.name}").collect()
        }
        assert all(comments[name] for name in table.schema)


def test_append_preserves_duplicates(spark, table):
    assert table.append(table_rows(spark, [FIRST_OF_JANUARY] * 2)) == 2
    assert read_fares(table) == [1, 2, 2, 2, 3]


def test_append_ignores_committed_task_output_of_failed_job(spark, table):
    (data_file,) = list_data_files(table, JANUARY.folder)
    orphan_dir = to_local_path(
        table.location / f"_temporary/0/task_1_m_0/{JANUARY.folder}"
    )
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-lost.parquet").write_bytes(data_file.read_bytes())
    table.append(table_rows(spark, [trip()]))
    assert read_fares(table) == [1, 2, 3, 10]


def test_bucketed_append_ignores_committed_task_output_of_failed_job(spark, warehouse):
    table = warehouse.bucketed_table(
        "by_vendor", TRIPS_SCHEMA, "pickup_datetime", ["vendor_id"]
    )
    for append_count in (1, 2):
        table.append(table_rows(spark, [trip()]))
        table_metadata = str(spark.sql(f"DESCRIBE EXTENDED {table.name}").collect())
        for attempt_id in ("0", re.search(r"attempt\.id=(\d+)", table_metadata)[1]):
            orphan_dir = to_local_path(
                table.location / f"_temporary/{attempt_id}/task_1_m_0/{JANUARY.folder}"
            )
            orphan_dir.mkdir(parents=True)
            (orphan_dir / "part-lost_00000.parquet").write_bytes(
                list_data_files(table)[0].read_bytes()
            )
        assert table.read().count() == append_count


def test_drop_scratch_warehouses_removes_database_and_files(spark):
    with patch("cabledger.sources.warehouse._scratch_databases", []):
        warehouse = Warehouse.scratch(spark)
        warehouse.trips.append(table_rows(spark, [trip()]))
        drop_scratch_warehouses()
    assert (
        not spark.catalog.databaseExists(warehouse.database)
        and not warehouse.root.exists()
    )


def test_reopening_recovers_partitions_missing_from_catalog(spark, folder):
    def open_trips_table(database):
        return Warehouse(folder / "shared", database).trips

    assert read_fares(open_trips_table("behind")) == []
    open_trips_table("ahead").append(table_rows(spark, [trip()]))
    assert read_fares(open_trips_table("behind")) == [10]


def test_replace_months_is_idempotent_and_preserves_other_partitions(spark, table):
    december_files = list_data_files(table, DECEMBER.folder)
    for _ in range(2):
        assert table.replace_months(table_rows(spark, [trip(), trip()]), [JANUARY]) == 2
    assert read_fares(table) == [1, 3, 10, 10]
    assert list_data_files(table, DECEMBER.folder) == december_files


def test_replace_months_with_empty_input_clears_partition(spark, table, open_warehouse):
    table.replace_months(table_rows(spark, []), [JANUARY])
    assert read_fares(table) == read_fares(open_warehouse().trips) == [1, 3]


@pytest.mark.parametrize("outsider", [LAST_OF_DECEMBER, UNDATED])
def test_replace_months_aborts_on_row_outside_target_partitions(spark, table, outsider):
    with pytest.raises(Exception, match="outside the months to replace"):
        table.replace_months(
            table_rows(spark, [trip(), outsider]).repartition(2), [JANUARY]
        )
    assert read_fares(table) == [1, 2, 3]


def test_delete_months_respects_month_boundary(table):
    for month in (DECEMBER, DECEMBER, Month(2030, 1)):
        table.delete_months([month])
        assert read_fares(table) == [2, 3]


def test_overwrite_clears_partitions_absent_from_input(spark, table):
    table.overwrite(table_rows(spark, [trip()]))
    assert read_fares(table) == [10]


def test_add_column_persists_schema_without_rewriting_files(
    spark, table, open_warehouse
):
    original_files = list_data_files(table)
    for _ in range(2):
        table.add_column("district_fee", "double")
    assert list_data_files(table) == original_files
    reopened_table = open_warehouse().trips
    reopened_table.append(
        table_rows(spark, [trip()]).withColumn("District_Fee", F.lit(0.75))
    )
    assert values(reopened_table.read(), "coalesce(district_fee, -1)") == [
        -1,
        -1,
        -1,
        0.75,
    ]


def test_rewrite_months_is_idempotent_per_change_id(table):
    for change_id in ("first", "first", "second"):
        doubled_df = table.read([JANUARY]).withColumn(
            "fare_amount", F.expr("fare_amount * 2")
        )
        table.rewrite_months(doubled_df, change_id)
    assert read_fares(table) == [1, 3, 8]
    assert not table.location.holds("_rewrite_*")


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for _ in range(2):
        table.append(table_rows(spark, [FIRST_OF_JANUARY, UNDATED]))
    original_rows = values(table.read(), "*")
    december_files = list_data_files(table, DECEMBER.folder)
    assert values(compact_trips(table), "*") == [
        (at("2023-12-01"), 1, 15, 1, 1),
        (at("2024-01-01"), 3, 45, 3, 1),
        (None, 3, 45, 3, 1),
    ]
    assert values(table.read(), "*") == original_rows
    assert list_data_files(table, DECEMBER.folder) == december_files
    compacted_files = list_data_files(table)
    compact(table)
    assert list_data_files(table) == compacted_files


def test_compaction_reaches_target_file_size_with_many_duplicates(spark, warehouse):
    table, target_bytes = warehouse.trips, 60_000
    skewed_fare_expr = "IF(n % 3 = 0, 1, xxhash64(n) / 1e18)"
    trips_df = table_rows(spark, [trip()]).withColumn(
        "n", F.expr("explode(sequence(1, 40000))")
    )
    table.append(
        trips_df.withColumn("fare_amount", F.expr(skewed_fare_expr)).repartition(150)
    )
    original_fares = read_fares(table)
    compact(table, target_bytes)
    file_sizes = [file.stat().st_size for file in list_data_files(table)]
    assert len(file_sizes) > 1 and all(
        target_bytes / 4 <= size <= target_bytes * 2 for size in file_sizes
    )
    assert read_fares(table) == original_fares


def test_crash_during_compaction_causes_no_data_loss_or_duplicates(
    spark, table, open_warehouse
):
    table.append(table_rows(spark, [FIRST_OF_JANUARY]))
    with interrupt_partition_swap(JANUARY.folder):
        compact(table)
    reopened_table = open_warehouse().trips
    reopened_table.append(table_rows(spark, [trip()]))
    compact(reopened_table)
    assert read_fares(reopened_table) == [1, 2, 2, 3, 10]
    assert len(list_data_files(reopened_table, JANUARY.folder)) == 1
