"""Tests that partitioned writes avoid memory-intensive sorts in an untuned Spark session."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cabledger.ready_made import QUERIES
from cabledger.sources.archive import Archive
from cabledger.sources.cleaned import write_cleaned_history
from tests.archives import write_archive
from tests.rows import table_rows, trip

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_files_of(spark, tmp_path, monkeypatch):
    """Provide a query runner that returns the lowest per-task file writer limit across all writes."""
    writer_limits = []

    def spy_on(write_method):
        def wrapper(writer, *args, **kwargs):
            writer_limits.append(int(writer._spark.conf.get(MAX_FILE_WRITERS_KEY)))
            return write_method(writer, *args, **kwargs)

        return wrapper

    def run_query(query):
        query(spark.newSession(), write_archive(tmp_path, raw_trips=[trip()]))
        return min(writer_limits)

    for name in ("save", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return run_query


@pytest.mark.parametrize(("own_limit", "sorts"), [(None, False), (0, True)])
def test_write_sorts_only_if_session_disables_concurrent_writers(
    spark, warehouse, own_limit, sorts
):
    session = spark.newSession()
    table = warehouse.trips
    session.conf.unset(MAX_FILE_WRITERS_KEY)
    if own_limit is not None:
        session.conf.set(MAX_FILE_WRITERS_KEY, own_limit)
    trips_df = table_rows(
        session, [trip(f"2024-{month:02}-10 08:00:00") for month in range(1, 13)]
    )
    assert table.append(trips_df) == 12
    plan = session.sql(f"EXPLAIN INSERT INTO {table.name} TABLE {table.name}").first()[
        0
    ]
    assert "WriteFiles" in plan and bool(re.search(r"\bSort \[", plan)) == sorts


@pytest.mark.parametrize(
    "name",
    [
        "apply_reissued_files",
        "apply_sound_reissues",
        "evolve_trips_table",
        "publish_staging_view",
        "stream_reissued_files",
        "transform_monthly_files",
        "append_months",
        "load_trips_table",
        "stream_drop_resent_trips",
        "build_fact_trips",
        "stream_ingest_new_months",
        "track_checks_across_runs",
    ],
)
def test_writer_limit_avoids_sort_for_12_monthly_partitions(open_files_of, name):
    assert open_files_of(QUERIES[name]) > 12


def test_writer_limit_avoids_sort_for_cleaned_history(open_files_of, folder):
    def write_history(session, archive):
        write_cleaned_history(Archive(session, archive).clean(), folder / "cleaned")

    assert open_files_of(write_history) > 12
