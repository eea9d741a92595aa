"""Shared pytest fixtures."""

import pytest

from tallymark.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
