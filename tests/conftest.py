from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hemline.operators.recommend.matrix import PRODUCT_CELLS_SETTING
from hemline.operators.skew import GROUP_ROWS_SETTING
from hemline.session import build_session
from hemline.sources.storage import CHECKPOINT_SETTING
from hemline.sources.tables import Tables
from tests.awkward import write_edge_case_tables

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session in a DST time zone, to catch results that depend on the session time zone."""
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # The suite runs many tiny tests, which favours a small heap and the JVM's C1 compiler.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session with low thresholds, so small inputs exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "12")
    session.conf.set(PRODUCT_CELLS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def model_dir(data_root) -> str:
    """Path to a dataset large enough for model evaluation."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)
