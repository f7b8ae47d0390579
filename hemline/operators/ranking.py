"""Row numbering and top-N selection within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from hemline.functions.columns import row_number_within
from hemline.operators.skew import materialise_lookup
from hemline.sources.storage import materialise

SortOrder = Sequence[Column | str]

_MAX_BROADCAST_RUNS = 100_000


def number_small_groups(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``, processing each group in a single task."""
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        row_number().over(window).cast("bigint").alias("position"),
        count("*").over(unbounded_window).alias("group_size"),
    )


def number_large_groups(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``, distributing each group across tasks.

    Rows are range-partitioned by sort order. The input partition ID is the final partitioning key,
    so even a large run of identical rows can span several partitions.
    """
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*by, *order, "_origin")
        .sortWithinPartitions(*by, *order)
        .drop("_origin")
    )
    return rank_presorted_groups(sorted_rows, by, spark_partition_id())


def rank_presorted_groups(
    rows: DataFrame, by: Sequence[str], range_id: Column
) -> DataFrame:
    """Add ``position`` and ``group_size`` to groups already sorted across ascending ranges.

    Each range must be read by one task. A row's position is its row number in the range plus its
    group's row count in earlier ranges. Range boundaries may change on recomputation, so the rows
    are materialised before being counted and read back.
    """
    sorted_rows = materialise(
        rows.withColumns({"_range": range_id, "_row": monotonically_increasing_id()}),
        "sorted",
    )
    runs = sorted_rows.groupBy(*by, "_range").agg(
        F.min("_row").alias("_first"), count("*").alias("_rows")
    )
    window = Window.partitionBy(*by)
    n_preceding = F.sum("_rows").over(window.orderBy("_range")) - col("_rows")
    run_key = struct(*by, "_range").alias("_run")
    offsets = runs.select(
        run_key,
        (n_preceding + 1 - col("_first")).alias("_offset"),
        F.sum("_rows").over(window).alias("group_size"),
    )
    return (
        sorted_rows.select("*", run_key)
        .join(materialise_lookup(offsets, _MAX_BROADCAST_RUNS), "_run")
        .withColumn("position", col("_row") + col("_offset"))
        .drop("_run", "_range", "_row", "_offset")
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    Each input partition is limited to ``limit`` rows per group before the groups are merged. Spark
    does this automatically up to a threshold; larger limits need an explicit partial top-N step.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        rows = (
            rows.withColumn("_origin", spark_partition_id())
            .withColumn("rank", row_number_within([*by, "_origin"], order))
            .where(col("rank") <= limit)
            .drop("_origin")
        )
    return rows.withColumn("rank", row_number_within(by, order)).where(
        col("rank") <= limit
    )
