"""Truncated singular value decomposition of the uncentred purchase matrix ``X``.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011): a random basis in product
space is multiplied by ``X' X`` and orthonormalised until the singular values converge. The basis
is oversampled to twice the requested rank, so convergence takes only a few iterations.

The initial basis is a hash of the product ids, so the broadcast and join implementations run the
same iterations and give the same result.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, transform

from hemline.operators.recommend.interactions import PAIR_KEY
from hemline.operators.recommend.kernels.arrays import to_list_array, to_matrix
from hemline.operators.recommend.kernels.factors import (
    add_power_step,
    project_customers,
)
from hemline.operators.recommend.matrix import (
    ProductAggregator,
    PurchaseMatrix,
    vector_sum,
)
from hemline.operators.skew import skew_safe_join
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise

# Iteration stops when no singular value changes by more than this relative tolerance.
_TOLERANCE = 0.002
_OVERSAMPLING = 10

Basis = TypeVar("Basis", np.ndarray, DataFrame)


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches its iteration limit before converging."""


@dataclass(frozen=True)
class Decomposition:
    """Singular values, customer coordinates ``X V`` and product loadings ``V``."""

    singular_values: list[float]
    customers: DataFrame
    products: DataFrame

    def loadings(self) -> DataFrame:
        """Return one row per component and product, with components numbered from 1."""
        singular_values = lit(self.singular_values).cast("array<double>")
        index = col("pos")
        return self.products.select("product_id", posexplode("vector")).select(
            (index + 1).alias("component"),
            "product_id",
            get(singular_values, index).alias("singular_value"),
            col("col").alias("loading"),
        )


def decompose(matrix: PurchaseMatrix, settings: RecommenderSettings) -> Decomposition:
    """Compute the leading ``factors`` components, capped below the customer and product counts."""
    max_width = 2 * settings.factors + _OVERSAMPLING
    customers = matrix.pairs.select("customer_id").distinct()
    width = min(matrix.n_products, customers.limit(max_width).count())
    rank = min(settings.factors, width - 1)
    if rank < 1:
        return Decomposition([], *matrix.zero_vectors(0))
    solver = (
        _decompose_by_broadcast if matrix.fits_a_task(width) else _decompose_by_joins
    )
    return solver(matrix, rank, width, settings)


def _iterate_until_converged(
    step: Callable[[Basis], tuple[Basis, np.ndarray]],
    basis: Basis,
    rank: int,
    max_iter: int,
) -> tuple[Basis, list[float]]:
    """Apply ``step`` until its estimates of the eigenvalues of ``X' X`` converge."""
    singular_values = np.full(rank, np.inf)
    for _ in range(max(2, max_iter)):
        basis, eigenvalues = step(basis)
        previous = singular_values
        singular_values = np.sqrt(_zero_small_eigenvalues(eigenvalues)[:rank])
        if np.allclose(previous, singular_values, rtol=_TOLERANCE, atol=0):
            break
    else:
        message = f"the singular values have not settled in {max_iter} passes; raise iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return basis, singular_values.tolist()


def _zero_small_eigenvalues(eigenvalues: np.ndarray) -> np.ndarray:
    threshold = eigenvalues[0] * np.finfo(float).eps * 10
    return np.where(eigenvalues > threshold, eigenvalues, 0.0)


def _decompose_by_broadcast(
    matrix: PurchaseMatrix, rank: int, width: int, settings: RecommenderSettings
) -> Decomposition:
    def update_basis(basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gram_product = matrix.sum_by_product(
            basis, ProductAggregator(width, add_power_step)
        )
        return np.linalg.svd(gram_product, full_matrices=False)[:2]

    initial_basis = matrix.random_factors(width, settings.seed)
    basis, singular_values = _iterate_until_converged(
        update_basis, initial_basis, rank, settings.iterations
    )
    loadings = np.ascontiguousarray(basis[:, :rank])
    return Decomposition(
        singular_values,
        matrix.customer_vectors(loadings, project_customers),
        matrix.product_vectors(loadings),
    )


def _decompose_by_joins(
    matrix: PurchaseMatrix, rank: int, width: int, settings: RecommenderSettings
) -> Decomposition:
    """Run subspace iteration with the basis as a DataFrame, to support any number of products."""
    key_counts = {
        key: materialise(matrix.pairs.groupBy(key).count(), "sizes") for key in PAIR_KEY
    }

    def multiply_by_matrix(
        vectors: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        weighted = transform("vector", lambda x: x * col("weight"))
        joined = skew_safe_join(
            matrix.pairs, vectors, join_key, "inner", key_counts[join_key]
        )
        return joined.groupBy(group_key).agg(vector_sum(weighted).alias("vector"))

    def update_basis(basis: DataFrame) -> tuple[DataFrame, np.ndarray]:
        customers = materialise(
            multiply_by_matrix(basis, "product_id", "customer_id"), "projected"
        )
        gram_product = materialise(
            multiply_by_matrix(customers, "customer_id", "product_id"), "directions"
        )
        return _tall_skinny_svd(gram_product, width)

    initial_basis = matrix.random_vectors(width, settings.seed).drop("idx")
    basis, singular_values = _iterate_until_converged(
        update_basis, initial_basis, rank, settings.iterations
    )
    loadings = materialise(
        basis.withColumn("vector", F.slice("vector", 1, rank)), "loadings"
    )
    return Decomposition(
        singular_values,
        multiply_by_matrix(loadings, "product_id", "customer_id"),
        loadings,
    )


def _tall_skinny_svd(products: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Compute a tall matrix's left singular vectors and singular values using per-partition QR."""

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((width, width))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch["vector"])]), mode="r"
            )
        yield pa.record_batch({"vector": to_list_array(r_factor)})

    r_factors = (
        products.select("vector")
        .mapInArrow(compute_r_factor, "vector array<double>")
        .toArrow()
    )
    _, singular_values, vt = np.linalg.svd(
        to_matrix(r_factors["vector"]), full_matrices=False
    )
    projection = vt.T / np.where(
        _zero_small_eigenvalues(singular_values) > 0, singular_values, np.inf
    )

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_list_array(to_matrix(batch["vector"]) @ projection)
            yield pa.record_batch(
                {"product_id": batch["product_id"], "vector": vectors}
            )

    return products.mapInArrow(project_partition, products.schema), singular_values
