import os
import sys
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark import cloudpickle

from passagework.operators.blocks import BLOCK_BYTES_KEY, BROADCAST_BYTES_KEY
from passagework.session import build_session
from passagework.sources.scratch import create_scratch_schema
from tests import awkward_tables
from tests.support import Tables

# Pickle test-defined models by value so Python workers can load them regardless of pytest's working directory.
cloudpickle.register_pickle_by_value(sys.modules["tests"])
settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "3g",
        # Use an unusual time zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def schema(spark):
    """Create an empty scratch schema and return its name."""
    return create_scratch_schema(spark)


@pytest.fixture(scope="session")
def sample():
    """Return the generated sample tables."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01 awkward").split()
)
def data(request, tmp_path_factory):
    """Parametrize a test over datasets: folders under `TEST_DATA_DIR` and small edge-case tables generated here."""
    if request.param == "awkward":
        return Tables(awkward_tables.write(tmp_path_factory.mktemp("awkward")))
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(params=["broadcast", "tiles"])
def strategy(request, spark):
    """Run a test with the default size limits, then with limits low enough to shuffle queries into many tiles."""
    limits = (
        {BROADCAST_BYTES_KEY: "0", BLOCK_BYTES_KEY: "2000"}
        if request.param == "tiles"
        else {}
    )
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield request.param
    for name in limits:
        spark.conf.unset(name)
