from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from hemline.operators.recommend.kernels.arrays import to_list_array
from hemline.operators.recommend.kernels.factors import solve_customers


def test_solve_customers_peak_memory_is_bounded_relative_to_output():
    rng = np.random.default_rng(1)
    products = rng.integers(100, size=(10_000, 8))
    baskets = pa.record_batch(
        {"products": to_list_array(products), "weights": to_list_array(products + 1.0)}
    )
    tracemalloc.start()
    try:
        vectors = solve_customers(baskets, rng.normal(size=(100, 50)), 0.01)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * vectors.nbytes
