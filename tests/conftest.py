"""Shared Spark session and dataset fixtures for the job tests."""

import os
from contextlib import contextmanager
from functools import cache

import pytest

from tastegrid.kernels import batches
from tastegrid.runtime.session import build_session
from tests.support.dense import Dataset
from tests.support.odd_tables import odd_rows, unusable_rows, write_tables
from tests.support.settings import NO_BROADCAST_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="run the job tests on these data sets instead: 'quirky', 'unusable', 'empty' or a"
        " folder under TEST_DATA_DIR, each optionally followed by '-unbroadcast'",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "unbroadcast: also run with nothing fitting a broadcast"
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        default_names = ["sf0.001", "quirky", "unusable"]
        if metafunc.definition.get_closest_marker("unbroadcast"):
            default_names.append("quirky-unbroadcast")
        selected_names = metafunc.config.getoption("data", None)
        metafunc.parametrize("data", selected_names or default_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tastegrid tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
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
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a loader for named datasets, either synthetic or a folder under TEST_DATA_DIR."""
    factories = {"quirky": odd_rows, "unusable": unusable_rows, "empty": dict}

    @cache
    def load_dataset(name):
        if name in factories:
            return Dataset(
                write_tables(tmp_path_factory.mktemp(name), factories[name]())
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.exit(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                4,
            )
        return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], name))

    return load_dataset


@pytest.fixture
def data(request, datasets, configured, monkeypatch):
    """Yield a dataset. "quirky" uses tiny Arrow batches so that groups span batch boundaries."""
    name = request.param.removesuffix("-unbroadcast")
    settings = {} if name == request.param else dict(NO_BROADCAST_CONF)
    if name == "quirky":
        settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = "5"
        monkeypatch.setattr(batches, "_WINDOW_ROWS", 10)
    with configured(settings):
        yield datasets(name)


@pytest.fixture
def quirky(datasets):
    return datasets("quirky")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
