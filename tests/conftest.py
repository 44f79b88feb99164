"""Shared fixtures: a local SparkSession, input table folders and reference models."""

import os

import pytest

from mailsluice import build_session
from tests import odd_tables
from tests.brute_force.world import ReferenceModel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession, deliberately not in UTC: results must not depend on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def world(folder):
    return ReferenceModel(folder)


@pytest.fixture(scope="session")
def odd_world(odd_folder):
    return ReferenceModel(odd_folder)
