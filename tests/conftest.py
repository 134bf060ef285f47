"""Shared pytest fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from molharbor import FileFeed, Journal, Loader, ParquetStore, build_session
from molharbor.schema import STRUCTURE_SCHEMA
from tests import awkward
from tests.feeds import write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The optimising JIT compiler is not worth its overhead on tiny inputs.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    return build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session's time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Return each dataset's directory in turn. The edge-case dataset runs with ``as_if_large``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def loader(spark, tmp_path):
    """Return a loader for the test feed whose target store does not exist yet."""
    feed = FileFeed(spark, write_feed(tmp_path / "the feed [1]"))
    store = ParquetStore(spark, str(tmp_path / "the store"))
    return Loader(feed, store, Journal(spark, str(tmp_path / "the journal")))


@pytest.fixture
def batch(spark):
    """Return a factory that builds a structures DataFrame from ``id:smiles`` shorthand."""

    def build_df(row_spec):
        pairs = [row.split(":") for row in row_spec.split()]
        return spark.createDataFrame(
            [(int(chem_id), smiles, None, None) for chem_id, smiles in pairs],
            STRUCTURE_SCHEMA,
        )

    return build_df
