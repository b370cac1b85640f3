import os
from itertools import count
from pathlib import Path

import pytest

from spinlog.session import build_session
from spinlog.sources.data_folder import read_history, read_table
from spinlog.sources.scratch import SHARED_FOLDER_SETTING
from spinlog.sources.warehouse import Warehouse
from tests.odd_data import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables

# The tests run many tiny jobs, so full JIT optimization wouldn't pay off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Executors often run without a locale. Non-ASCII names must still be preserved.
ASCII_ENCODING_OPTION = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} {ASCII_ENCODING_OPTION}",
    }
    session = build_session("spinlog-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes rows, keyed by table name, to a new data folder."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)


@pytest.fixture
def table_of(spark, folder_of):
    return lambda table, rows: read_table(spark, folder_of(**{table: rows}), table)


@pytest.fixture
def history_of(spark, folder_of):
    return lambda **tables: read_history(spark, folder_of(**tables))


@pytest.fixture
def warehouse_of(spark, folder_of):
    def build_warehouse(**tables):
        data_dir = folder_of(**tables)
        return Warehouse.copy_of(spark, data_dir, f"{data_dir}-warehouse")

    return build_warehouse


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(setting, value):
        original_settings.setdefault(setting, spark.conf.get(setting))
        spark.conf.set(setting, value)

    yield set_conf
    for setting, value in original_settings.items():
        spark.conf.set(setting, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths, sampling every row so that hot keys are still detected."""
    for setting, value in LARGE_DATA_SETTINGS.items():
        configure(setting, value)
    monkeypatch.setattr("spinlog.operators.joins.SAMPLE_ONE_IN", 1)
