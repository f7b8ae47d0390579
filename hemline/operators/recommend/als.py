"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

Customer-product pairs with a positive weight have preference 1 and confidence ``1 + weight``. All
other pairs have preference 0 and confidence 1.

MLlib's solver sends the factors of all a product's buyers to one task, causing skew on popular
products. The broadcast and join strategies here avoid this. They use the same initialisation and
updates, and produce the same model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, xxhash64

from hemline.operators.recommend.kernels import factors as kernels
from hemline.operators.recommend.matrix import (
    ProductAggregator,
    PurchaseMatrix,
    vector_sum,
)
from hemline.operators.skew import max_group_rows, skew_safe_join
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise, materialise_step

_PARTNERS_PER_BLOCK = 2_000


def factorise(
    matrix: PurchaseMatrix, settings: RecommenderSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the customer and product factors, each with a ``vector`` column."""
    if not matrix.n_pairs:
        return matrix.zero_vectors(settings.factors)
    can_broadcast = matrix.fits_a_task(kernels.equation_size(settings.factors))
    return (_factorise_with_broadcast if can_broadcast else _factorise_with_joins)(
        matrix, settings
    )


def make_basket_solver(
    matrix: PurchaseMatrix, product_factors: DataFrame, settings: RecommenderSettings
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that computes customer factors from baskets.

    Returns None if the matrix is empty or ``product_factors`` is too large for a single task.
    """
    if not matrix.n_pairs or not matrix.fits_a_task(
        kernels.equation_size(settings.factors)
    ):
        return None
    solve = partial(kernels.solve_customers, penalty=settings.regularisation)
    return matrix.embedder(matrix.factors_of(product_factors), solve)


def _factorise_with_broadcast(
    matrix: PurchaseMatrix, settings: RecommenderSettings
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with one pass over the baskets per iteration, without shuffling customer factors."""
    rank = settings.factors
    penalty = settings.regularisation
    aggregator = ProductAggregator(
        kernels.equation_size(rank),
        add_terms=partial(kernels.add_product_equations, penalty=penalty),
        finish=partial(kernels.solve_equations, shared=penalty * np.eye(rank)),
    )
    initial_factors = matrix.random_factors(rank, settings.seed)
    product_factors = matrix.refine(initial_factors, aggregator, settings.iterations)
    customer_factors = matrix.customer_vectors(
        product_factors, partial(kernels.solve_customers, penalty=penalty)
    )
    return customer_factors, matrix.product_vectors(product_factors)


def _factorise_with_joins(
    matrix: PurchaseMatrix, settings: RecommenderSettings
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with both factor matrices as DataFrames, which scales to any number of products."""
    preferences = matrix.pairs.where("weight > 0")
    customer_zeros, product_zeros = matrix.zero_vectors(settings.factors)
    if preferences.isEmpty():
        return customer_zeros, product_zeros
    customer_blocks = _PreferenceBlocks.of(preferences, "customer_id", "product_id")
    product_blocks = _PreferenceBlocks.of(preferences, "product_id", "customer_id")

    def run_iteration(product_factors: DataFrame) -> DataFrame:
        customer_factors = customer_blocks.solve(
            product_factors, product_blocks.sizes, settings
        )
        return product_blocks.solve(customer_factors, customer_blocks.sizes, settings)

    product_factors = matrix.random_vectors(settings.factors, settings.seed).drop("idx")
    for _ in range(settings.iterations):
        product_factors = materialise_step(
            product_factors.sparkSession,
            partial(run_iteration, product_factors),
            "factors",
        )
    customer_factors = customer_blocks.solve(
        product_factors, product_blocks.sizes, settings
    )
    return (
        customer_factors.unionByName(
            customer_zeros.join(customer_factors, "customer_id", "anti")
        ),
        product_factors.unionByName(
            product_zeros.join(product_factors, "product_id", "anti")
        ),
    )


@dataclass(frozen=True)
class _PreferenceBlocks:
    """Preferences grouped by customer or by product and split into blocks of bounded size."""

    key: str
    partner: str
    sizes: DataFrame
    blocks: DataFrame
    has_parts: bool

    @classmethod
    def of(cls, preferences: DataFrame, key: str, partner: str) -> _PreferenceBlocks:
        sizes = materialise(preferences.groupBy(key).count(), "sizes")
        n_blocks = ceil(
            col("count") / min(_PARTNERS_PER_BLOCK, max_group_rows(preferences))
        )
        blocks = skew_safe_join(preferences, sizes, key, "inner", sizes).withColumns(
            {"block": pmod(xxhash64(partner), n_blocks), "is_part": n_blocks > 1}
        )
        has_split_keys = not sizes.where(n_blocks > 1).isEmpty()
        return cls(
            key,
            partner,
            sizes,
            materialise(blocks.drop("count"), "blocks"),
            has_split_keys,
        )

    def solve(
        self,
        partner_factors: DataFrame,
        partner_sizes: DataFrame,
        settings: RecommenderSettings,
    ) -> DataFrame:
        """Solve for each key's factors, summing the normal equations of keys that span blocks."""
        rank = settings.factors
        gram = _gram_matrix(partner_factors, rank) + settings.regularisation * np.eye(
            rank
        )
        schema = self.blocks.select(self.key, "is_part").schema.add(
            partner_factors.schema["vector"]
        )
        block_results = materialise(
            skew_safe_join(
                self.blocks, partner_factors, self.partner, "inner", partner_sizes
            )
            .groupBy(self.key, "is_part", "block")
            .agg(collect_list(struct("weight", "vector")).alias("partners"))
            .drop("block")
            .mapInArrow(partial(kernels.solve_blocks, gram), schema.toNullable()),
            "factors",
        )
        single_block_factors = block_results.where(~col("is_part")).drop("is_part")
        if not self.has_parts:
            return single_block_factors
        sum_expr = vector_sum(col("vector")).alias("vector")
        equations = block_results.where("is_part").groupBy(self.key).agg(sum_expr)
        multi_block_factors = equations.mapInArrow(
            partial(kernels.solve_summed, gram), single_block_factors.schema
        )
        return single_block_factors.unionByName(
            materialise(multi_block_factors, "factors")
        )


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    terms = vectors.select("vector").mapInArrow(
        kernels.gram_terms, "vector array<double>"
    )
    return np.reshape(terms.agg(vector_sum(col("vector"))).first()[0], (rank, rank))
