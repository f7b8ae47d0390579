from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
)


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Edge-case documents with extra columns that collide with the operators' internal names."""
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents) -> DataFrame:
    return odd_documents.limit(0)


@pytest.fixture(params=["spark", "strained_spark"])
def session(request) -> SparkSession:
    """Run a test with both the default session and one with a 12-row hot-key threshold."""
    return request.getfixturevalue(request.param)
