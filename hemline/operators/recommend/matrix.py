"""The customer-by-product matrix of purchase weights, and distributed operations on it.

A retailer has far more customers than products, and one best seller may be in a third of all
baskets. When the product factor matrix is small enough, it is therefore broadcast, each task
computes partial sums over its own customers, and only those sums are shuffled. The purchases
themselves are not shuffled, so best sellers cause no skew.

For larger catalogs, vectors stay in DataFrames and are joined to the purchases instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from hemline.operators.history import aggregate
from hemline.operators.recommend.interactions import PAIR_KEY, build_id_index
from hemline.operators.recommend.kernels.arrays import (
    packed,
    to_list_array,
    to_matrix,
    unpacked,
)
from hemline.operators.skew import broadcast_if_small
from hemline.sources.storage import materialise

PRODUCT_CELLS_SETTING = "spark.hemline.maxProductCells"
_DEFAULT_PRODUCT_CELLS = 32_000_000

_MIN_PAIRS_PER_TASK = 70_000
_MAX_PAIRS_PER_TASK = 5_000_000
_MIN_PRODUCTS_PER_TASK = 8
_BLOCK_BYTES = 4 << 20


class ProductAggregator(NamedTuple):
    """An aggregation that sums ``width`` values per product, then applies ``finish``.

    ``add_terms(baskets, factors, sums)`` accumulates a batch's terms into ``sums``, which has one
    row per product plus a final row for terms shared by all products.
    """

    width: int
    add_terms: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], None]
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray


@dataclass(frozen=True)
class PurchaseMatrix:
    """Materialised customer-product pairs with their ``weight``, and each product's ``idx``."""

    pairs: DataFrame
    products: DataFrame
    n_pairs: int
    n_products: int

    @classmethod
    def of(cls, pairs: DataFrame) -> PurchaseMatrix:
        """Build the matrix and its product index from materialised purchase pairs."""
        index = build_id_index(pairs, ["product"]).select(
            "product_id", col("idx").cast("int")
        )
        products = materialise(index, "products")
        return cls(
            pairs.select(*PAIR_KEY, "weight"), products, pairs.count(), products.count()
        )

    @property
    def _cell_limit(self) -> int:
        conf = self.pairs.sparkSession.conf
        return int(conf.get(PRODUCT_CELLS_SETTING, str(_DEFAULT_PRODUCT_CELLS)))

    def fits_a_task(self, width: int) -> bool:
        """Return whether ``width`` values per product can be broadcast and summed within a task."""
        return self.n_products * width <= self._cell_limit

    @property
    def _busy_cores(self) -> int:
        n_cores = self.pairs.sparkSession.sparkContext.defaultParallelism
        return max(1, min(n_cores, math.ceil(self.n_pairs / _MIN_PAIRS_PER_TASK)))

    @cached_property
    def baskets(self) -> DataFrame:
        """A materialised table with one row per customer: ``products`` indices and ``weights``."""
        n_partitions = max(self._busy_cores, self.n_pairs / _MAX_PAIRS_PER_TASK)
        indexed = self.pairs.join(broadcast_if_small(self.products), "product_id")
        aggregates = {"items": sort_array(collect_list(struct("idx", "weight")))}
        baskets = aggregate(
            indexed.repartition(math.ceil(n_partitions), "customer_id"),
            ["customer_id"],
            aggregates,
        ).selectExpr("customer_id", "items.idx AS products", "items.weight AS weights")
        return materialise(baskets.sortWithinPartitions("customer_id"), "baskets")

    def sum_by_product(
        self, factors: np.ndarray, sums: ProductAggregator
    ) -> np.ndarray:
        """Compute ``sums`` in one pass over the baskets. Both widths must pass ``fits_a_task``."""
        factors_bc = self.pairs.sparkSession.sparkContext.broadcast(factors)
        try:
            purchases = self.baskets.select("products", "weights")
            return _sum_baskets(purchases, iter, factors_bc, sums, self.n_products)
        finally:
            factors_bc.destroy()

    def refine(
        self, factors: np.ndarray, sums: ProductAggregator, n_iterations: int
    ) -> np.ndarray:
        """Iterate ``sum_by_product``, using each result as the next iteration's factors.

        Every task emits partial sums for all products. The baskets are therefore cached in one
        partition per core, so that shuffle size does not depend on the number of customers.
        """
        blocks = (
            self.baskets.repartition(self._busy_cores, "customer_id")
            .sortWithinPartitions("customer_id")
            .select("products", "weights")
            .mapInArrow(partial(packed, _BLOCK_BYTES), "block binary")
            .persist()
        )
        try:
            for _ in range(n_iterations):
                factors_bc = self.pairs.sparkSession.sparkContext.broadcast(factors)
                try:
                    factors = _sum_baskets(
                        blocks, unpacked, factors_bc, sums, self.n_products
                    )
                finally:
                    factors_bc.destroy()
        finally:
            blocks.unpersist()
        return factors

    def random_vectors(self, width: int, seed: int) -> DataFrame:
        """Return the products with a roughly unit-length ``vector`` determined by id and seed."""
        scale = math.sqrt(3 / width) / 2.0**63
        random_vector = transform(
            sequence(lit(1), lit(width)),
            lambda dim: xxhash64("product_id", dim, lit(seed)) * scale,
        )
        return self.products.withColumn("vector", random_vector)

    def random_factors(self, width: int, seed: int) -> np.ndarray:
        """Collect ``random_vectors`` as a matrix. The width must pass ``fits_a_task``."""
        return to_matrix(
            self.random_vectors(width, seed).toArrow().sort_by("idx")["vector"]
        )

    def customer_vectors(
        self,
        factors: np.ndarray,
        embed: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return each customer's ``bought`` ids and ``vector`` from ``embed(baskets, factors)``."""
        return self.embedder(factors, embed)(self.baskets)

    def embedder(
        self,
        factors: np.ndarray,
        embed: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a ``customer_vectors`` transform for any basket table, keeping other columns."""
        ids = self.products.toArrow().sort_by("idx")["product_id"].combine_chunks()
        model_bc = self.pairs.sparkSession.sparkContext.broadcast((factors, ids))

        def embed_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product_factors, product_ids = model_bc.value
            for batch in batches:
                vectors = to_list_array(embed(batch, product_factors))
                indices = batch["products"]
                bought = pa.ListArray.from_arrays(
                    indices.offsets, product_ids.take(indices.values)
                )
                passthrough = batch.drop_columns(["products", "weights"])
                yield passthrough.append_column("vector", vectors).append_column(
                    "bought", bought
                )

        def with_vectors(df: DataFrame) -> DataFrame:
            schema = StructType([*df.drop("products", "weights").schema])
            schema.add("vector", ArrayType(DoubleType()))
            schema.add("bought", ArrayType(self.pairs.schema["product_id"].dataType))
            return df.mapInArrow(embed_partition, schema.toNullable())

        return with_vectors

    def factors_of(self, vectors: DataFrame) -> np.ndarray:
        """Collect every product's ``vector`` as a matrix. The width must pass ``fits_a_task``."""
        indexed = self.products.join(vectors, "product_id")
        return to_matrix(indexed.toArrow().sort_by("idx")["vector"])

    def product_vectors(self, factors: np.ndarray) -> DataFrame:
        """Return each product with its row of ``factors`` as a ``vector`` column."""
        factor_table = pa.table(
            {"idx": np.arange(len(factors)), "vector": to_list_array(factors)}
        )
        vectors = self.pairs.sparkSession.createDataFrame(factor_table)
        return self.products.join(vectors, "idx").drop("idx")

    def zero_vectors(self, length: int) -> tuple[DataFrame, DataFrame]:
        """Return all-zero customer and product vectors, for when there is too little data to fit."""
        id_dfs = (
            self.pairs.select("customer_id").distinct(),
            self.products.select("product_id"),
        )
        return tuple(df.withColumn("vector", zero_vector(length)) for df in id_dfs)


def zero_vector(length: int) -> Column:
    """Return an all-zero vector, which scores 0 against any other vector."""
    return array_repeat(lit(0.0), length)


def vector_sum(vectors: Column) -> Column:
    """Sum equal-length arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(vectors)))


def _sum_baskets(
    baskets: DataFrame,
    opened: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    factors: Broadcast,
    sums: ProductAggregator,
    n_products: int,
) -> np.ndarray:
    """Compute sharded partial sums per partition, then merge and finalise each shard in one task."""
    width, add_terms, finalise = sums
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(min(n_cores, n_products / _MIN_PRODUCTS_PER_TASK))

    def serialise_shard(shard: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"shard": np.int32([shard]), "numbers": [values.tobytes()]}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((n_products + 1, width))
        for batch in opened(batches):
            add_terms(batch, factors.value, acc)
        acc[:-1] += acc[-1]
        for shard, partial_sum in enumerate(np.array_split(acc[:-1], n_shards)):
            yield serialise_shard(shard, partial_sum)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for shard, payload in zip(batch["shard"].to_pylist(), batch["numbers"]):
                partial_sum = np.frombuffer(payload.as_buffer()).reshape(-1, width)
                totals[shard] = totals.get(shard, 0) + partial_sum
        for shard, total in totals.items():
            yield serialise_shard(shard, finalise(total))

    schema = "shard int, numbers binary"
    rows = (
        baskets.mapInArrow(compute_partial_sums, schema)
        .repartitionById(n_shards, "shard")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    )
    return np.frombuffer(b"".join(row.numbers for row in sorted(rows))).reshape(
        n_products, -1
    )
