"""Per-batch ALS and SVD kernels for factorising the purchase matrix ``X``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.operators.recommend.kernels.arrays import (
    explode_lists,
    to_list_array,
    to_matrix,
)

# Process rows in chunks whose factors fit in the CPU cache.
_CHUNK_ENTRIES = 1_024
_CHUNK_ROWS = 256


def _baskets_to_coo(
    baskets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of baskets to COO format: customer rows, product indices and weights."""
    customers, products = explode_lists(baskets["products"])
    return (
        customers,
        products.to_numpy(),
        pc.list_flatten(baskets["weights"]).to_numpy(),
    )


def _groups_by_size(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of rows with equal entry counts, and a matrix of their entries' positions."""
    sizes = np.bincount(rows)
    order = np.argsort(rows.astype(np.min_scalar_type(len(sizes))), kind="stable")
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        group = np.flatnonzero(sizes == size)
        positions = order[starts[group, None] + np.arange(size)]
        chunk_size = min(_CHUNK_ROWS, max(1, _CHUNK_ENTRIES // size))
        for start in range(0, len(group), chunk_size):
            yield group[start : start + chunk_size], positions[
                start : start + chunk_size
            ]


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    matrix: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix."""
    result = np.zeros((n_rows, matrix.shape[1]))
    for group, positions in _groups_by_size(rows):
        result[group] = (weights[positions][:, None, :] @ matrix[columns[positions]])[
            :, 0
        ]
    return result


def project_customers(baskets: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
    """Compute ``X V``, projecting each basket onto the product directions."""
    return _sparse_dense_matmul(*_baskets_to_coo(baskets), directions, len(baskets))


def add_power_step(
    baskets: pa.RecordBatch, directions: np.ndarray, sums: np.ndarray
) -> None:
    """Accumulate this batch's contribution to ``X' X V`` into the per-product ``sums``."""
    customers, products, weights = _baskets_to_coo(baskets)
    projected = project_customers(baskets, directions)
    sums += _sparse_dense_matmul(products, customers, weights, projected, len(sums))


def solve_customers(
    baskets: pa.RecordBatch, factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for each customer's least-squares factors, holding the product factors fixed."""
    gram = factors.T @ factors + penalty * np.eye(factors.shape[1])
    return _solve_least_squares(
        *_positive_interactions(baskets), factors, gram, len(baskets)
    )


def add_product_equations(
    baskets: pa.RecordBatch, factors: np.ndarray, sums: np.ndarray, penalty: float
) -> None:
    """Accumulate this batch's terms of the product normal equations into ``sums``.

    The last row of ``sums`` accumulates the Gram matrix of the customer factors.
    """
    customer_factors = solve_customers(baskets, factors, penalty)
    customers, products, weights = _positive_interactions(baskets)
    rank = factors.shape[1]
    sums[-1, :-rank] += (customer_factors.T @ customer_factors)[np.triu_indices(rank)]
    _accumulate_normal_equations(products, customers, weights, customer_factors, sums)


def equation_size(rank: int) -> int:
    """Return the packed size of one row's normal equations: upper triangle plus right-hand side."""
    return rank * (rank + 1) // 2 + rank


def solve_equations(sums: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Solve each row's summed normal equations, adding ``shared`` to every left-hand side."""
    rank = len(shared)
    packed_indices = np.zeros((rank, rank), int)
    packed_indices[np.triu_indices(rank)] = np.arange(sums.shape[1] - rank)
    lhs = sums.take(np.maximum(packed_indices, packed_indices.T), axis=1) + shared
    return np.linalg.solve(lhs, sums[:, -rank:, None])[:, :, 0]


def gram_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of each batch of vectors, flattened into one row."""
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        yield pa.record_batch(
            {"vector": to_list_array((vectors.T @ vectors).reshape(1, -1))}
        )


def solve_blocks(
    gram: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute factors from blocks of weighted ``partners``, or partial equations if ``is_part``."""
    for batch in batches:
        for is_partial in (False, True):
            blocks = batch.filter(pc.equal(batch["is_part"], is_partial))
            if not len(blocks):
                continue
            rows, partners = explode_lists(blocks["partners"])
            weights = partners.field("weight").to_numpy()
            vectors = partners.field("vector")
            terms = (rows, np.arange(len(rows)), weights, to_matrix(vectors))
            if is_partial:
                result = np.zeros((len(blocks), equation_size(len(gram))))
                _accumulate_normal_equations(*terms, result)
            else:
                result = _solve_least_squares(*terms, gram, len(blocks))
            yield blocks.drop_columns("partners").append_column(
                "vector", to_list_array(result)
            )


def solve_summed(
    gram: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the summed normal equations in ``vector`` with their solutions."""
    for batch in batches:
        solutions = solve_equations(to_matrix(batch["vector"]), gram)
        yield batch.drop_columns("vector").append_column(
            "vector", to_list_array(solutions)
        )


def _positive_interactions(
    baskets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    customers, products, weights = _baskets_to_coo(baskets)
    is_positive = weights > 0
    return customers[is_positive], products[is_positive], weights[is_positive]


def _solve_least_squares(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
    gram: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Solve for the row factors of a sparse preference matrix, given its column ``factors``.

    Solves ``(G + B' W B) x = B' (1 + w)``, where ``B`` holds the factors of the row's nonzero
    columns, ``W`` their weights, and ``G`` is the regularised Gram matrix of all columns. For a row
    with fewer entries than factors, the push-through identity reduces this to one equation per entry.
    """
    factors_gram_inv = factors @ np.linalg.inv(gram)
    result = np.zeros((n_rows, len(gram)))
    for group, positions in _groups_by_size(rows):
        column_factors = factors.take(columns[positions], axis=0)
        weight = weights[positions][:, :, None]
        if positions.shape[1] < len(gram):
            gram_inv_bt = factors_gram_inv.take(columns[positions], axis=0).mT
            lhs = np.eye(positions.shape[1]) + weight * (column_factors @ gram_inv_bt)
            result[group] = (gram_inv_bt @ np.linalg.solve(lhs, 1 + weight))[:, :, 0]
        else:
            lhs = gram + column_factors.mT @ (weight * column_factors)
            result[group] = np.linalg.solve(lhs, column_factors.mT @ (1 + weight))[
                :, :, 0
            ]
    return result


def _accumulate_normal_equations(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Add ``B' W B`` and ``B' (1 + w)`` to the ``sums`` of each row."""
    rank = factors.shape[1]
    triu_indices = np.flatnonzero(np.triu(np.ones((rank, rank))))
    for group, positions in _groups_by_size(rows):
        column_factors = factors.take(columns[positions], axis=0)
        weight = weights[positions][:, :, None]
        weighted_gram = (column_factors.mT @ (weight * column_factors)).reshape(
            len(group), -1
        )
        sums[group] += np.hstack(
            [
                weighted_gram.take(triu_indices, axis=1),
                ((1 + weight).mT @ column_factors)[:, 0],
            ]
        )
