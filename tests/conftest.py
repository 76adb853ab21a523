import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from settlecast.plans.saved import load_summary, save_sides
from settlecast.queries.exports import Exports
from settlecast.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with task retries and a non-UTC time zone to expose time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session without auto-broadcast or partition coalescing, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    """Path to a dataset of about 200 markets."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    """Path to a dataset of about 2,000 markets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, tiny):
    """Path to a synthetic edge-case dataset with several files per table."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), models_from=tiny)


@pytest.fixture(scope="session")
def saved(spark, small):
    """Paths to the training tables built from the ``small`` dataset."""
    exports = Exports(spark, small)
    summary = exports.save(exports.summary(), "summary")
    trajectory = exports.save_trajectory()
    train, test = save_sides(load_summary(spark, summary), exports.output)
    return SimpleNamespace(
        summary=summary, train=train, test=test, trajectory=trajectory
    )
