"""Shared pytest fixtures: a local SparkSession and small test datasets."""

from __future__ import annotations

import pytest

from footfall.session import build_session
from tests import awkward_tables
from tests.support import get_data_dir

SMALL_DICTIONARY = {
    "the": "0",
    "a": "0",
    "cat": "1",
    "sat": "1",
    "mat": "1",
    "sun": "1",
    "set": "1",
    "upon": "01",
    "hello": "01",
    "happy": "10",
    "merrily": "100",
    "understand": "201",
    "'tis": "1",
    "tis": "0",
    "hmm": "",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("footfall-tests", spark_conf)


@pytest.fixture(scope="session")
def dictionary(spark):
    return (
        spark.createDataFrame(SMALL_DICTIONARY.items(), "word STRING, stress STRING")
        .coalesce(1)
        .cache()
    )


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(awkward_tables.ROWS_BY_TABLE, []),
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
