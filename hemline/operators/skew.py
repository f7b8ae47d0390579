"""Helpers for sizing partitions and handling data skew caused by hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hemline.sources.storage import materialise

GROUP_ROWS_SETTING = "spark.hemline.maxGroupRows"
_DEFAULT_GROUP_ROWS = 100_000

MAX_BROADCAST_KEYS = 200_000

_SINGLE_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 1_000_000


def iteration_partitions(n_rows: int) -> int:
    """Return the number of partitions to use for an iterative fit.

    Every iteration waits for all tasks, so the count initially grows with the square root of the
    row count. It does not depend on cluster size, because MLlib seeds its RNG per partition.
    """
    return math.ceil(
        max(math.sqrt(n_rows / _SINGLE_PARTITION_ROWS), n_rows / _MAX_PARTITION_ROWS)
    )


def max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per group that a single task should sort or join."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``max_rows``, to avoid join skew.

    Larger tables fall back to a shuffle join, in which Spark splits skewed partitions.
    """
    return broadcast(df) if df.count() <= max_rows else df


def materialise_lookup(df: DataFrame, max_rows: int = 2_000) -> DataFrame:
    """Compute an expensive lookup table once: broadcast it if small, else write it to storage."""
    rows = df.limit(max_rows + 1).toArrow()
    if len(rows) > max_rows:
        return materialise(df, "lookup")
    return broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def find_hot_keys(
    df: DataFrame, key: str, sizes: DataFrame | None = None
) -> DataFrame | None:
    """Return the non-null keys with more than ``max_group_rows`` rows, or ``None`` if none exist.

    Pass each key's precomputed ``count`` as ``sizes`` to avoid scanning ``df``.
    """
    sizes = df.groupBy(key).count() if sizes is None else sizes
    oversized = sizes.where(col(key).isNotNull() & (col("count") > max_group_rows(df)))
    hot_keys = materialise_lookup(oversized.select(key), MAX_BROADCAST_KEYS)
    return None if hot_keys.isEmpty() else hot_keys


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with ``hot_keys``."""
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join without shuffling the rows of hot keys.

    Those rows are broadcast-joined to their matches in ``lookup``, which must have one row per key.
    """
    hot_keys = find_hot_keys(df, join_key, sizes)
    if hot_keys is None:
        return df.join(lookup, join_key, how)
    regular_df, hot_df = split_by_hot_keys(df, join_key, hot_keys)
    regular_lookup, hot_lookup = split_by_hot_keys(lookup, join_key, hot_keys)
    return regular_df.join(regular_lookup, join_key, how).unionByName(
        hot_df.join(broadcast_if_small(hot_lookup), join_key, how)
    )
