from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import session_builder
from playmart.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("playmart-tests")
        # Allow one failure per task so that tests can exercise retries.
        .master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Results must not depend on the session time zone, so use one with a large, fractional UTC offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before(monkeypatch):
    """Make a table's next load raise `InterruptedError` after its files are written but before it is published."""
    original_publish = Warehouse.publish
    tables_to_fail = set()

    def publish_or_fail(warehouse, table, *args, **kwargs):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise InterruptedError(table.name)
        original_publish(warehouse, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)
    return tables_to_fail.add
