"""Helpers for creating small test DataFrames and collecting their results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hemline.schemas import TRANSACTIONS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Rows under a layout such as ``"customer_id string, revenue"``.

    A column without a type has that of the purchase log. Timestamps may be given as ISO text.
    """
    rows, columns = list(rows), {}
    for index, field in enumerate(schema.split(",")):
        name, *dtype = field.split()
        dtype = dtype[0] if dtype else TRANSACTIONS.types[name]
        values = [row[index] for row in rows]
        if dtype == "timestamp_ntz":
            values = [value and datetime.fromisoformat(str(value)) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a schema and rows using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict of each key's value or tuple of values, asserting that keys are unique."""
    rows = df.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_ranked_lists(
    df: DataFrame, key_col: str = "customer_id", item_col: str = "product_id"
) -> dict:
    """Collect each key's items in rank order, asserting that ranks are consecutive from 1."""
    items_by_key = {}
    for row in sorted(df.collect(), key=lambda row: row.rank):
        items_by_key.setdefault(row[key_col], []).append(row[item_col])
        assert row.rank == len(items_by_key[row[key_col]])
    return items_by_key
