"""Shared fixtures for the Spark session and test data directories."""

import os

import numpy as np
import pytest

from tests.support import brute_force, tables
from tonewatch.functions.clock import EPOCH
from tonewatch.model.classifier import Classifier
from tonewatch.plans.inputs import Workspace
from tonewatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared Spark session.

    Its time zone is far from UTC and has a DST transition within the data's two-week range.
    Results must not depend on the session time zone.
    """
    settings = {
        "spark.master": "local[4,2]",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("tonewatch tests", settings)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"),
        {**tables.make_edge_case_rows(), **tables.make_model_rows()},
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with models and stop words, but no tweets, uploads, messages or documents."""
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), tables.make_model_rows()
    )


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def model():
    """Create a classifier with coefficients of 2 for 'nasty' and -2 for 'nice', and an intercept of -1."""
    coefficients = np.zeros(10_000)
    coefficients[[brute_force.bucket("nasty"), brute_force.bucket("nice")]] = 2, -2
    return Classifier(("the",), np.ones(10_000), coefficients, -1.0, saved_at=EPOCH)
