"""Fixtures shared by all tests."""

import os

import pytest

from stopclock.scratch import CHECKPOINT_DIR
from stopclock.session import build_session
from tests.builders import write_inputs
from tests.messy_network import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use an unusual one to expose any that do.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample networks sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(spark, messy, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory and returns its path."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
