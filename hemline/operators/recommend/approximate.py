"""Approximate top-N collaborative filtering that prunes candidates to reduce scoring cost.

Few products appear in any customer's top ten. A sample of customers is scored exactly to identify
them, and all customers are then scored against only those candidates. The candidate set adapts to
the model: the more preferences vary, the more products are needed to reach the target coverage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hemline.operators.quantiles import exact_cut_points
from hemline.operators.recommend.calls import DEFAULT_SIZE
from hemline.operators.recommend.collaborative import FactorModel
from hemline.sources.storage import materialise

_MIN_SAMPLE_CUSTOMERS = 3_000


def select_candidate_products(
    model: FactorModel, size: int, coverage: float
) -> DataFrame:
    """Return the most recommended products, which make up ``coverage`` of a sample's results."""
    # With one sampled customer per product, products the sample misses are rarely recommended.
    sample_fraction = max(_MIN_SAMPLE_CUSTOMERS, model.products.count()) / max(
        1, model.count_customers()
    )
    uniform_hash = pmod(xxhash64("customer_id", lit("panel")), 2**30) / 2**30
    sample_model = model.where(uniform_hash < sample_fraction)
    sample_recs = materialise(
        sample_model.top_lists(size).select("product_id"), "panel"
    )
    rec_counts = sample_recs.groupBy("product_id").count()
    (min_count,) = exact_cut_points(
        sample_recs.join(rec_counts, "product_id"), "count", [1 - coverage], "lower"
    )
    return model.products.join(
        rec_counts.where(col("count") >= min_count), "product_id", "semi"
    )


def approximate_top_lists(
    model: FactorModel, size: int = DEFAULT_SIZE, coverage: float = 0.98
) -> DataFrame:
    """Approximate ``model.top_lists`` with exact scores and a recall of about ``coverage``.

    Customers whose past purchases could leave too few candidates fall back to exact scoring.
    """
    candidates = materialise(select_candidate_products(model, size, coverage), "likely")
    has_enough_candidates = model.n_excluded + size <= candidates.count()
    pruned_model = replace(model.where(has_enough_candidates), products=candidates)
    exact_model = model.where(~has_enough_candidates)
    return pruned_model.top_lists(size).unionByName(exact_model.top_lists(size))
