"""Item-to-item "also bought" recommendations for product pages and cross-selling.

Products are compared by the cosine similarity of their buyer sets. Product pairs within a basket
are never enumerated. Instead, each basket is replicated to every product block it overlaps, and a
task counts co-occurrences for one block over one shard of the baskets. This limits skew: a very
large basket is spread across blocks, and a popular product across as many shards as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    floor,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hemline.operators.history import aggregate
from hemline.operators.recommend.calls import DEFAULT_SIZE
from hemline.operators.recommend.interactions import (
    PAIR_KEY,
    build_id_index,
    get_valid_purchase_lines,
)
from hemline.operators.recommend.kernels.overlaps import (
    PRODUCTS_PER_BLOCK,
    top_similar_products,
    count_overlaps,
)
from hemline.operators.recommend.matching import SCORE_DIGITS
from hemline.operators.skew import max_group_rows, skew_safe_join
from hemline.sources.storage import materialise

_COOCCURRENCE_SCHEMA = (
    "idx bigint, own_buyers bigint, "
    "partner array<bigint>, buyers array<bigint>, shared array<bigint>"
)
_NEIGHBOURS_SCHEMA = (
    "idx bigint, rank int, partner bigint, shared_buyers bigint, similarity double"
)


def also_bought(
    transactions: DataFrame, catalog: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return each sold product's ``size`` most similar catalog products with a buyer in common.

    Each customer counts once, regardless of spend. Ties are broken by ascending product ID.
    """
    pairs = materialise(
        get_valid_purchase_lines(transactions).select(*PAIR_KEY).distinct(), "pairs"
    )
    products = _index_sold_products(pairs, catalog)
    item = struct("idx", col("count").alias("buyers"), "is_listed")
    baskets = aggregate(
        skew_safe_join(pairs, products, "product_id", "inner", sizes=products),
        ["customer_id"],
        {
            "items": collect_list(item),
            "blocks": collect_set(struct("block", "n_shares")),
        },
    )

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return top_similar_products(size, SCORE_DIGITS, batches)

    neighbours = (
        baskets.select("customer_id", "items", inline("blocks"))
        .select(
            "block", pmod(xxhash64("customer_id"), "n_shares").alias("share"), "items"
        )
        .groupBy("block", "share")
        .applyInArrow(count_overlaps, _COOCCURRENCE_SCHEMA)
        .groupBy("idx")
        .applyInArrow(find_neighbours, _NEIGHBOURS_SCHEMA)
    )
    return (
        neighbours.join(products.select("idx", "product_id"), "idx")
        .join(
            products.selectExpr("idx AS partner", "product_id AS also_product_id"),
            "partner",
        )
        .select("product_id", "rank", "also_product_id", "shared_buyers", "similarity")
    )


def _index_sold_products(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's ``idx``, buyer ``count``, ``block`` and shard count ``n_shares``."""
    buyer_counts = materialise(pairs.groupBy("product_id").count(), "buyers")
    catalog_products = catalog.select(
        "product_id", lit(True).alias("is_listed")
    ).distinct()
    block_purchases = F.sum("count").over(Window.partitionBy("block"))
    return materialise(
        build_id_index(buyer_counts, ["product"])
        .join(buyer_counts, "product_id")
        .join(catalog_products, "product_id", "left")
        .fillna({"is_listed": False})
        .withColumn("block", floor(col("idx") / PRODUCTS_PER_BLOCK))
        .withColumn("n_shares", ceil(block_purchases / max_group_rows(pairs))),
        "products",
    )
