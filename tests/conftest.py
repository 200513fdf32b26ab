import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from martkit.session import build_session
from martkit.sources.folders import Folder
from tests import small_shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one whose DST transition skips midnight.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Skewed joins must also be split with Spark's default setting.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(configured):
    """Disable partition coalescing and broadcast joins so small data is planned like large data."""
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Return a source folder containing the handwritten ``small_shop`` tables."""
    return write_tables(tmp_path_factory.mktemp("shop"), **small_shop.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a source folder in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the given rows to a new source folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a crash just before a completed write to the
    named table is committed. The block must raise the injected error."""

    @contextmanager
    def fail_before_commit(table):
        original_rename = Folder.rename

        def rename_or_fail(folder, target):
            if f"/{table}/" in target.uri:
                raise OSError("made-up power cut")
            original_rename(folder, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up power cut"
        ):
            patch.setattr(Folder, "rename", rename_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def location(tmp_path_factory):
    """Return a new temporary folder for a database."""
    return str(tmp_path_factory.mktemp("database"))
