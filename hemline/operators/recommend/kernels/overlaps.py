"""Kernels for product co-occurrence counts and item-item similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hemline.operators.recommend.kernels.arrays import explode_lists

PRODUCTS_PER_BLOCK = 256


def count_overlaps(group: pa.Table) -> pa.Table:
    """Count basket co-occurrences between each product in the group's block and catalog products."""
    baskets = group["items"].combine_chunks()
    basket_indices, items = explode_lists(baskets)
    products, first_indices, inverse = np.unique(
        items.field("idx"), return_index=True, return_inverse=True
    )
    buyer_counts = items.field("buyers").to_numpy()[first_indices]
    is_listed = items.field("is_listed").to_numpy(zero_copy_only=False)[first_indices]
    encoded_baskets = pa.ListArray.from_arrays(baskets.offsets, inverse)
    product_order = np.argsort(inverse)
    offsets = np.searchsorted(inverse[product_order], np.arange(len(products) + 1))

    def count_cooccurrences(product: int) -> pa.ListArray:
        product_baskets = encoded_baskets.take(
            basket_indices[product_order[offsets[product] : offsets[product + 1]]]
        )
        shared_counts = (
            np.bincount(product_baskets.flatten(), minlength=len(products)) * is_listed
        )
        shared_counts[product] = 0
        nonzero = np.flatnonzero(shared_counts)
        columns = {
            "partner": products[nonzero],
            "buyers": buyer_counts[nonzero],
            "shared": shared_counts[nonzero],
        }
        return pa.ListArray.from_arrays(
            [0, len(nonzero)], pa.record_batch(columns).to_struct_array()
        )

    block_indices = np.flatnonzero(
        products // PRODUCTS_PER_BLOCK == group["block"][0].as_py()
    )
    neighbours = pa.concat_arrays(list(map(count_cooccurrences, block_indices)))
    list_columns = {
        field.name: pa.ListArray.from_arrays(
            neighbours.offsets, neighbours.values.field(field.name)
        )
        for field in neighbours.type.value_type
    }
    return pa.table(
        {
            "idx": products[block_indices],
            "own_buyers": buyer_counts[block_indices],
            **list_columns,
        }
    )


def top_similar_products(
    size: int, decimals: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one product's partial counts and yield its top ``size`` neighbours by cosine similarity."""
    neighbours = buyer_counts = shared_counts = np.empty(0, np.int64)
    for batch in batches:
        neighbours, buyer_counts, shared_counts = (
            np.concatenate([acc, batch[name].flatten()])
            for acc, name in (
                (neighbours, "partner"),
                (buyer_counts, "buyers"),
                (shared_counts, "shared"),
            )
        )
        neighbours, first_indices, inverse = np.unique(
            neighbours, return_index=True, return_inverse=True
        )
        buyer_counts, shared_counts = buyer_counts[first_indices], np.bincount(
            inverse, shared_counts
        ).astype(np.int64)
    similarity = np.round(
        shared_counts / np.sqrt(buyer_counts * float(batch["own_buyers"][0].as_py())),
        decimals,
    )
    top_indices = np.argsort(-similarity, stable=True)[:size]
    yield pa.record_batch(
        {
            "idx": np.full(len(top_indices), batch["idx"][0].as_py()),
            "rank": np.arange(1, len(top_indices) + 1, dtype=np.int32),
            "partner": neighbours[top_indices],
            "shared_buyers": shared_counts[top_indices],
            "similarity": similarity[top_indices],
        }
    )
