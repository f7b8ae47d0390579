"""Exact top-k search by dot product between two tables of vectors, without a full cross join.

Both tables are split into blocks of bounded size. Each task multiplies one query block by one
item block and emits only the top k per query. Either table may be arbitrarily large.
Items that fit in a single block are broadcast to avoid shuffling the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.operators.ranking import top_n_per_group
from hemline.operators.recommend.kernels.tiles import top_k_in_tile, take_top_eligible
from hemline.operators.skew import broadcast_if_small

SCORE_DIGITS = 9

_ITEMS_PER_BLOCK = 16_384
_QUERIES_PER_BLOCK = 100_000
_RESULTS_PER_BLOCK = 1_000_000
_RESULTS_PER_BATCH = 20_000
_MIN_QUERIES_PER_TASK = 1_000
_MATCHING_COLUMNS = (
    "vector",
    "features",
    "depth",
    "excluded",
    "tags",
    "wanted",
    "length",
)


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    query_id: str,
    item_id: str,
    query_limits: DataFrame | None = None,
    offers_per_block: int = _ITEMS_PER_BLOCK,
    keep_eligible: int | None = None,
) -> DataFrame:
    """Return the ``depth`` items with the highest dot product for each query.

    Both tables have a ``vector`` column. If they also have ``features``, vectors are sparse and
    ``features`` names their entries. A query never matches the item ids in its ``excluded`` list.
    If both tables have ``tags``, it only matches items that share at least one tag with it.

    The result has the queries' other columns, the item id, ``score`` and ``rank``. Scores are
    rounded to nine decimals before comparison, and ties go to the lower item id. With
    ``keep_eligible``, each query's matches are then limited to that many ``eligible`` items. If
    the items have a ``group``, matches are filtered to the query's ``wanted`` groups and limited
    to its ``length``. An empty ``wanted`` list allows all groups.

    Block sizes come from an initial pass over the queries. If they are expensive to compute, pass
    a cheaper ``query_limits`` table for that pass. It must cover every query, with its id and
    ``depth``, plus ``wanted`` and ``length`` if the queries have those columns.
    """
    queries = queries.where("depth > 0")
    limit_cols = (
        ("depth", "wanted", "length") if "group" in items.columns else ("depth",)
    )
    query_limits = (
        (queries if query_limits is None else query_limits)
        .select(query_id, *limit_cols)
        .where("depth > 0")
    )
    n_items = items.count()
    depth = least("depth", lit(n_items))
    n_queries, n_results, max_depth = query_limits.agg(
        count("*"), F.sum(depth), F.max(depth)
    ).first()

    spark = queries.sparkSession
    schema = StructType(
        [*queries.drop(*_MATCHING_COLUMNS).schema, items.schema[item_id]]
    )
    schema = schema.add("score", "double").add("rank", "integer").toNullable()
    if not n_results:
        return spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(schema)
    n_item_blocks = math.ceil(n_items / offers_per_block)

    def match_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        tile_matches = top_k_in_tile(
            query_block, item_block, arrow_schema, SCORE_DIGITS
        )
        if keep_eligible is None or n_item_blocks > 1:
            return tile_matches
        return take_top_eligible(tile_matches, item_block, keep_eligible)

    if n_item_blocks == 1:
        return _match_without_shuffle(queries, items, match_tile, schema)

    n_query_blocks = _query_block_count(
        n_queries, n_results, spark.sparkContext.defaultParallelism / n_item_blocks
    )
    grid = (n_query_blocks, n_item_blocks)
    item_vectors = items.drop("group")
    query_tiles = _group_by_tile(
        queries,
        grid,
        _hash_block_id(query_id, n_query_blocks),
        _explode_block_ids(n_item_blocks),
    )
    item_tiles = _group_by_tile(
        item_vectors,
        grid,
        _explode_block_ids(n_query_blocks),
        _hash_block_id(item_id, n_item_blocks),
    )
    matches = query_tiles.cogroup(item_tiles).applyInArrow(match_tile, schema)
    top_k = top_n_per_group(matches, [query_id], [desc("score"), item_id], max_depth)
    top_k = top_k.join(query_limits, query_id).where("rank <= depth")
    if "group" in items.columns:
        with_groups = top_k.join(
            broadcast_if_small(items.select(item_id, "group")), item_id
        )
        is_allowed = (F.size("wanted") == 0) | array_contains("wanted", col("group"))
        top_k = top_n_per_group(
            with_groups.where(is_allowed), [query_id], ["rank"], max_depth
        )
        top_k = top_k.where(col("rank") <= col("length"))
    if keep_eligible is not None:
        eligible = broadcast_if_small(items.where("eligible").select(item_id))
        top_k = top_n_per_group(
            top_k.join(eligible, item_id), [query_id], ["rank"], keep_eligible
        )
    return top_k.select(*schema.names)


def _match_without_shuffle(
    queries: DataFrame,
    items: DataFrame,
    match_tile: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Match each query partition against one broadcast item block, in chunks of bounded output."""
    items_bc = queries.sparkSession.sparkContext.broadcast(items.toArrow())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_results = np.cumsum(
                np.minimum(batch["depth"].to_numpy(), len(items_bc.value))
            )
            chunks = np.unique_all(n_results // _RESULTS_PER_BLOCK)
            for start, size in zip(chunks.indices, chunks.counts):
                matches = match_tile(pa.table(batch.slice(start, size)), items_bc.value)
                yield from matches.combine_chunks().to_batches(_RESULTS_PER_BATCH)

    return queries.mapInArrow(match_partition, schema)


def _query_block_count(n_queries: int, n_results: int, available_cores: float) -> int:
    """Return the block count needed to bound each task's input and output and use the cores."""
    blocks_for_memory = max(
        n_queries / _QUERIES_PER_BLOCK, n_results / _RESULTS_PER_BLOCK
    )
    blocks_for_parallelism = min(available_cores, n_queries / _MIN_QUERIES_PER_TASK)
    return math.ceil(max(blocks_for_memory, blocks_for_parallelism))


def _group_by_tile(
    df: DataFrame, grid: tuple[int, int], row: Column, column: Column
) -> GroupedData:
    """Group records by the tile at their ``row`` and ``column``, with one partition per tile."""
    n_rows, n_columns = grid
    with_coords = df.select("*", row.alias("_row"), column.alias("_column"))
    tile_id = (col("_row") * n_columns + col("_column")).cast("int").alias("tile")
    tiles = with_coords.select(*df.columns, tile_id).repartitionById(
        n_rows * n_columns, "tile"
    )
    return tiles.groupBy("tile")


def _hash_block_id(id_column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_column), n_blocks)


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
