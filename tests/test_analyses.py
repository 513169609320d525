"""Check that analyses give the same results on a file-loaded warehouse and its source archive."""

from datetime import datetime

import pytest

from cabledger import duckdb_sql
from cabledger.analyses import ANALYSES
from cabledger.months import Month
from cabledger.plans.runs import backfill
from cabledger.plans.zone_history import merge_zone_history
from cabledger.sources.archive import Archive
from cabledger.sources.landing import land_files
from cabledger.sources.selection import Selection
from cabledger.sources.warehouse import Warehouse
from tests.ahead import precompute_results
from tests.archives import assert_same_table, run_sql
from tests.rows import values

STATEMENTS = duckdb_sql.load_statements()

# Maps each landing directory to the archive tables it contains.
LANDING_SCENARIOS = {
    "first": ["raw_trips"],
    "reissued": ["raw_trips", "reissued_trips"],
    "redelivered": ["raw_trips", "reissued_trips", "redelivered_trips"],
    "drifted": ["drifted_trips"],
}
REQUIRED_SETTINGS = {
    "balance_route_matrix": {"later_from": datetime(2024, 7, 1)},
    "forecast_zone_demand": {"month": Month(2024, 12)},
}


@pytest.fixture(scope="module")
def select(spark, awkward_archive):
    archive = Archive(spark, awkward_archive)
    warehouse = Warehouse.scratch(spark)
    for landing, tables in LANDING_SCENARIOS.items():
        for table in tables:
            land_files(archive.table(table), warehouse.root / landing)
    zone_csv = archive.unpack_zone_csv(warehouse.root)
    warehouse.zones.overwrite(archive.zones())
    merge_zone_history(warehouse, archive.zones(), valid_from=None)
    backfill(warehouse, warehouse.root / "first", Month(2023, 1), Month(2025, 12))
    return lambda landing, months=None: Selection(
        warehouse, months, warehouse.root / landing, zone_csv
    )


@pytest.fixture(scope="module")
def warehouse_answer(request, select):
    def run_analysis(name):
        analysis, landing = ANALYSES[name], "first"
        if "editions" in analysis.inputs:
            landing = "redelivered"
        elif "reissues" in analysis.inputs:
            landing = "reissued"
        elif "delivered_files" in analysis.inputs:
            landing = "drifted"
        return analysis.run(
            select(landing), **REQUIRED_SETTINGS.get(name, {})
        ).toArrow()

    yield from precompute_results(request, run_analysis)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_runs_on_a_warehouse(warehouse_answer, awkward_archive, name):
    actual = warehouse_answer(name=name)
    if name == "reconcile_table_with_files":
        assert actual.num_rows == 0
    elif name in STATEMENTS:
        assert_same_table(actual, run_sql(awkward_archive, STATEMENTS[name]))
    else:
        assert actual.num_rows > 0


@pytest.mark.parametrize(
    "name", ["stock", "editions", "trips_per_month", "cleaning_audit"]
)
def test_analysis_includes_only_selected_months(select, name):
    result_df = ANALYSES[name].run(select("first", [Month(2024, 3), Month(2024, 6)]))
    assert [str(month)[:7] for month in values(result_df, result_df.columns[0])] == [
        "2024-03",
        "2024-06",
    ]
