import os
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tagflow.execution import settings
from tagflow.operators.skew import HOT_ROWS_SETTING
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = SparkConf().setAll(
        [
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
            ("spark.log.level", "ERROR"),
            ("spark.driver.memory", "6g"),
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.sql.codegen.cache.maxEntries", "5000"),
            ("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse"))),
            # A half-hour UTC offset with DST exposes results that depend on the session time zone.
            ("spark.sql.session.timeZone", "America/St_Johns"),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the production-like sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset full of edge cases that are rare in production and return its path."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def eager_salting(spark):
    """Lower the hot-key threshold so that small tables exercise the salting code paths."""
    with settings(spark, {HOT_ROWS_SETTING: "5"}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> str:
    """Parametrize over the sample and edge-case datasets, salting hot keys in the latter."""
    if request.param == "awkward":
        request.getfixturevalue("eager_salting")
    return request.getfixturevalue(request.param)
