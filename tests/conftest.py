import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import build_session
from tallyhouse.operators import ordering
from tests import samples
from tests.support import plan_of, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Results must not depend on the session time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_source(tmp_path_factory):
    """An extract directory of sample rows with hand-calculated expected results."""
    return write_extract(tmp_path_factory.mktemp("worked"), samples.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory, data_dir):
    """The smallest dataset with edge-case rows added."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"),
        samples.EDGE_CASE_TABLES,
        on_top_of=data_dir / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def medium_source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame a test writes to Parquet, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Force large-table code paths by disabling auto broadcast, the window fast path and partition coalescing."""
    monkeypatch.setattr(ordering, "MOST_WINDOW_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
