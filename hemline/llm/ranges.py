"""Range partitioning with explicit boundaries, so that rows can span multiple ranges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    collect_set,
    count,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class KeyRanges:
    """Ascending split points. Range ``i`` starts at the ``i``-th; range 0 precedes the first."""

    starts: Column
    n_starts: int

    @classmethod
    def balancing(cls, df: DataFrame, key: Column) -> KeyRanges:
        """Build ranges with similar row counts, several per shuffle partition.

        Split points are keys of ``df`` and include the minimum. They are sampled once and embedded
        in the plan as a literal, so a retried task assigns its rows to the same ranges.
        """
        keys = df.select(key.alias("key"))
        n_keys, min_key = keys.agg(count("key"), F.min("key")).first()
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_samples = n_partitions * _RANGES_PER_PARTITION * _SAMPLES_PER_RANGE
        sampled_keys = keys.sample(min(1.0, n_samples / max(n_keys, 1)), seed=0)
        split_points = F.filter(
            sort_array(collect_set("key")),
            lambda _, index: index % _SAMPLES_PER_RANGE == 0,
        )
        starts = array_compact(array_union(array(lit(min_key)), split_points))
        as_json, n_starts = sampled_keys.agg(to_json(starts), size(starts)).first()
        return cls(
            from_json(lit(as_json), ArrayType(keys.schema["key"].dataType)), n_starts
        )

    def index_of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        strides = [1 << power for power in range(self.n_starts.bit_length(), -1, -1)]

        def advance(index: Column, stride: Column) -> Column:
            return when(self.start_of(index + stride) <= key, index + stride).otherwise(
                index
            )

        return aggregate(lit(strides), lit(0), advance)

    def start_of(self, index: Column) -> Column:
        """Return a range's lower bound, or null for range 0 and indexes past the last range."""
        return get(self.starts, index - 1)
