"""Shared fixtures for the Spark session, test archives and empty warehouses."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from cabledger.session import session_builder
from cabledger.sources.files import Location
from cabledger.sources.warehouse import Warehouse
from tests.archives import make_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster does.

    The session time zone observes DST, which must not affect any result.
    """
    session = (
        session_builder("cabledger-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), taxi_zones=[])


@pytest.fixture(scope="session", params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def landing(folder):
    (folder / "landing").make_folder()
    return folder / "landing"


@pytest.fixture
def open_warehouse(folder):
    """Return a factory that opens the warehouse like a new application, with no known tables."""
    return lambda: Warehouse(folder / "ware house", f"test_{uuid4().hex}")


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan as text."""

    def get_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan
