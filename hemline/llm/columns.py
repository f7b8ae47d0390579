"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, lower, lpad

from hemline.llm.kernels.arrays import iter_slices

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def hex64(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def apply_kernel(column: Column, kernel: Kernel, return_type: str) -> Column:
    """Apply ``kernel`` to a column as an Arrow UDF, in slices of at most a few megabytes.

    The UDF is marked non-deterministic only so that the optimiser evaluates it once, rather than
    once for each filter or column that references it.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch))
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type).asNondeterministic()(column)
