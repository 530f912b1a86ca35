from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from starloom.sources.warehouse import Snapshot, Warehouse
from tests.support.dirty import DirtyTableGenerator
from tests.support.metrics import with_row_counter
from tests.support.tables import read_folder, write_input_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,dirty",
        help="comma-separated folders to check the jobs on: empty, dirty or dirty-<seed>, which are"
        " built on the spot, or any folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        folder_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("folder", folder_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.driver.memory": "4g",
        # The test tables are tiny, so tune the JVM for fast startup rather than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory) -> str:
    """Return the path to a folder of input tables, parametrized by --tables."""
    kind, _, seed = request.param.partition("-")
    if kind == "dirty":
        return write_input_tables(
            tmp_path_factory.mktemp(kind), **DirtyTableGenerator(int(seed or 0)).build()
        )
    if kind == "empty":
        return write_input_tables(tmp_path_factory.mktemp(kind))
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture
def tables(folder) -> dict[str, list[dict]]:
    """Return the rows of every table in `folder`, keyed by table name."""
    return read_folder(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scanned(spark, monkeypatch):
    """Return an accumulator that counts the rows Spark scans from the table folders."""
    counter = spark.sparkContext.accumulator(0)
    original_scan = Snapshot.scan

    def counting_scan(snapshot, table, paths):
        df = original_scan(snapshot, table, paths)
        return (
            with_row_counter(df, counter)
            if set(paths) <= set(snapshot.paths_of(table))
            else df
        )

    monkeypatch.setattr(Snapshot, "scan", counting_scan)
    return counter


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    overridden_keys = set()

    def apply_settings(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    original_conf = spark.conf.getAll
    yield apply_settings
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)
