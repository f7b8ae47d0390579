"""Top-k item selection for each query within one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.operators.recommend.kernels.arrays import (
    explode_lists,
    to_dense_matrix,
    to_matrix,
)

# Maximum number of scores to compute per batch.
_MAX_SCORE_CELLS = 500_000


def _positions_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row. ``rows`` must be sorted ascending."""
    sizes = np.bincount(rows)
    return np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]


def _top_k_candidates(
    scores: np.ndarray, k: int, digits: int
) -> tuple[np.ndarray, ...]:
    """Return the row, column and rounded value of at least the top ``k`` finite scores per row."""
    # The k-th largest maximum over disjoint column groups is a cheap lower bound.
    n_groups = min(scores.shape[1], 4 * k + 64)
    trimmed = scores[:, : scores.shape[1] // n_groups * n_groups]
    maxima = np.sort(trimmed.reshape(len(scores), -1, n_groups).max(axis=1))
    threshold = np.maximum(
        maxima[:, -min(k, n_groups)] - 10.0**-digits, np.finfo(float).min
    )
    cells = np.flatnonzero(scores >= threshold[:, None])
    return (
        *np.divmod(cells, scores.shape[1]),
        np.round(scores.ravel()[cells], digits) + 0.0,
    )


def _top_k_items(
    scores: np.ndarray,
    item_profiles: np.ndarray,
    excluded: np.ndarray,
    depth: np.ndarray,
    digits: int,
) -> tuple[np.ndarray, ...]:
    """Return the row, item, score and rank of the top ``depth`` items per row.

    ``scores`` has one column per distinct item profile, and ``item_profiles`` maps each item to
    its profile. ``excluded`` lists the pairs to skip, as ``row * len(item_profiles) + item``.
    """
    sizes = np.bincount(item_profiles)
    excluded_rows, excluded_items = np.divmod(excluded, len(item_profiles))
    cells, n_excluded = np.unique(
        excluded_rows * len(sizes) + item_profiles[excluded_items], return_counts=True
    )
    scores.ravel()[cells[n_excluded == sizes[cells % len(sizes)]]] = -np.inf
    rows, profiles, values = _top_k_candidates(scores, int(depth.max()), digits)

    # Take enough items to fill the top k even if they include every excluded item. If one profile
    # has that many items, all lower-scoring profiles can be pruned.
    n_required = (depth + np.bincount(excluded_rows, minlength=len(depth)))[rows]
    threshold = np.full(len(depth), -np.inf)
    np.maximum.at(
        threshold, rows, np.where(sizes[profiles] >= n_required, values, -np.inf)
    )
    n_selected = np.where(
        values >= threshold[rows], np.minimum(sizes[profiles], n_required), 0
    )
    source_idx = np.repeat(np.arange(len(rows)), n_selected)
    member_idx = (np.cumsum(sizes) - sizes)[
        profiles[source_idx]
    ] + _positions_within_rows(source_idx)
    rows, items, values = (
        rows[source_idx],
        np.argsort(item_profiles, stable=True)[member_idx],
        values[source_idx],
    )

    order = np.lexsort((items, -values, rows))
    order = order[
        ~np.isin(rows * len(item_profiles) + items, excluded, assume_unique=True)[order]
    ]
    rank = _positions_within_rows(rows[order]).astype(np.int32) + 1
    in_top_k = rank <= depth[rows[order]]
    return (
        *(column[order[in_top_k]] for column in (rows, items, values)),
        rank[in_top_k],
    )


def take_top_eligible(matches: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Filter ``top_k_in_tile`` results to each query's top ``k`` ``eligible`` items and re-rank."""
    item_id = matches.column_names[-3]
    query_idx = np.cumsum(matches["rank"].to_numpy() == 1)
    eligible_ids = items[item_id].filter(items["eligible"])
    rows = np.flatnonzero(pc.is_in(matches[item_id], eligible_ids))
    rank = _positions_within_rows(query_idx[rows]).astype(np.int32) + 1
    reranked = (
        matches.take(rows).drop_columns("rank").append_column("rank", pa.array(rank))
    )
    return reranked.filter(rank <= k)


def _take_top_allowed(
    queries: pa.Table, groups: pa.DictionaryArray, rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and new rank of each row's top ``length`` items in ``wanted`` groups."""
    is_allowed = np.pad(
        to_dense_matrix(queries["wanted"], groups.dictionary) > 0, ((0, 0), (0, 1))
    )
    is_allowed[pc.list_value_length(queries["wanted"]).to_numpy() == 0] = True
    allowed_idx = np.flatnonzero(
        is_allowed[rows, groups.indices.fill_null(-1).to_numpy()[items]]
    )
    rank = _positions_within_rows(rows[allowed_idx]).astype(np.int32) + 1
    in_top_k = rank <= queries["length"].to_numpy()[rows[allowed_idx]]
    return allowed_idx[in_top_k], rank[in_top_k]


def top_k_in_tile(
    queries: pa.Table, items: pa.Table, schema: pa.Schema, digits: int
) -> pa.Table:
    """Return the top-k items for each query, as described in ``matching.find_top_k_matches``.

    Items with the same vector and tags are deduplicated into one profile and scored once.
    """
    *passthrough_cols, item_id, _, _ = schema.names
    if not len(items):
        return schema.empty_table()
    items = items.sort_by(item_id)
    ids = items[item_id].combine_chunks()
    features, tags = (
        pc.unique(pc.list_flatten(items[name])) if name in items.column_names else None
        for name in ("features", "tags")
    )

    def extract_vectors(table: pa.Table) -> np.ndarray:
        if features is None:
            return to_matrix(table["vector"])
        return to_dense_matrix(table["features"], features, table["vector"])

    def encode_tags(table: pa.Table) -> np.ndarray:
        return (
            np.empty((len(table), 0))
            if tags is None
            else to_dense_matrix(table["tags"], tags)
        )

    item_vectors = extract_vectors(items)
    item_tags = encode_tags(items)
    dedup_keys = np.hstack([item_vectors, item_tags])
    _, first_idx, item_profiles = np.unique(
        dedup_keys, axis=0, return_index=True, return_inverse=True
    )
    item_vectors = item_vectors[first_idx].T
    item_tags = item_tags[first_idx].T

    groups = None
    if "group" in items.column_names:
        groups = items["group"].combine_chunks().dictionary_encode()

    excluded_pairs = np.empty(0, int)
    if "excluded" in queries.column_names:
        query_idx, excluded_ids = explode_lists(queries["excluded"])
        item_idx = pc.index_in(excluded_ids, ids).fill_null(-1).to_numpy()
        excluded_pairs = np.sort(
            pc.unique((query_idx * len(ids) + item_idx)[item_idx >= 0])
        )

    results = [schema.empty_table()]
    batch_size = max(1, _MAX_SCORE_CELLS // max(item_vectors.shape))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = extract_vectors(batch) @ item_vectors
        if tags is not None:
            scores = np.where(encode_tags(batch) @ item_tags > 0, scores, -np.inf)
        low, high = np.searchsorted(
            excluded_pairs, np.array([start, start + batch_size]) * len(ids)
        )
        depth = np.minimum(batch["depth"].to_numpy(), len(ids))
        rows, columns, values, rank = _top_k_items(
            scores,
            item_profiles,
            excluded_pairs[low:high] - start * len(ids),
            depth,
            digits,
        )
        if groups is not None:
            allowed_idx, rank = _take_top_allowed(batch, groups, rows, columns)
            rows = rows[allowed_idx]
            columns = columns[allowed_idx]
            values = values[allowed_idx]
        output_cols = [
            *batch.select(passthrough_cols).take(rows).columns,
            ids.take(columns),
            values,
            rank,
        ]
        results.append(pa.table(output_cols, schema=schema))
    return pa.concat_tables(results)
