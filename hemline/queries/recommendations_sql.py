"""DuckDB reference SQL for the recommendation queries that need no fitted model."""

from hemline.queries.common_sql import (
    CUSTOMER_LINES,
    PRODUCTS,
    SEASON_START,
    finite_or_null,
    with_transaction_log,
)
from hemline.queries.profit_sql import PROFIT_MAP


def rank_within_groups(
    source_sql: str, partition_by: str, order_by: str, condition: str = "true"
) -> str:
    """Return SQL that assigns ``rank`` within each partition, then filters on ``condition``."""
    return f"""
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
                   FROM (SELECT COLUMNS(lambda name: name != 'rank') FROM ({source_sql})))
    WHERE {condition}
    """


SCORE_ORDER = "score DESC, product_id"

INTERACTIONS = f"""
SELECT customer_id, product_id,
       sum(ln(1 + if(amount > -1, amount, 0)) * if(discount >= 0.40, 0.3, 1)) AS weight
FROM (SELECT *, quantity * (revenue * (1 - discount))::DOUBLE AS amount FROM ({CUSTOMER_LINES}))
WHERE product_id IS NOT NULL GROUP BY ALL
"""

ID_INDEX = f"""
SELECT 'customer' AS kind, row_number() OVER (ORDER BY customer_id) - 1 AS idx, customer_id
FROM ({INTERACTIONS}) GROUP BY customer_id
UNION ALL BY NAME
SELECT 'product' AS kind, row_number() OVER (ORDER BY product_id) - 1 AS idx, product_id
FROM ({INTERACTIONS}) GROUP BY product_id
"""

ROUTES = f"""
SELECT customer_id, count(DISTINCT product_id) AS n_products,
       if(n_products >= 3, 'collaborative', 'content_based') AS route
FROM ({CUSTOMER_LINES}) GROUP BY customer_id
"""

ELIGIBLE_CANDIDATES = f"""
SELECT customer_id, product_id, max(score) AS score
FROM rec_candidates
SEMI JOIN ({INTERACTIONS}) USING (customer_id)
ANTI JOIN transaction_log USING (customer_id, product_id)
WHERE product_id IS NOT NULL AND isfinite(score) GROUP BY ALL
"""

_IN_SEASON = f"""
SELECT * FROM ({rank_within_groups(ELIGIBLE_CANDIDATES, "customer_id", SCORE_ORDER, "rank <= 30")})
JOIN ({PRODUCTS}) USING (product_id) WHERE season = 'SS'
"""

CANDIDATE_SHORTLISTS = f"""
SELECT customer_id, rank, product_id, score, product_name, category, price, season, margin_pct
FROM ({rank_within_groups(_IN_SEASON, "customer_id", SCORE_ORDER, "rank <= 10")})
"""

PRODUCT_FEATURES = f"""
SELECT * REPLACE (is_full_price - min(is_full_price) OVER () AS is_full_price,
                  is_drop - min(is_drop) OVER () AS is_drop)
FROM (
    SELECT product_id,
           CASE WHEN price IS NULL OR price < 0 THEN 'tier_nan' WHEN price < 30 THEN 'tier_budget'
                WHEN price < 80 THEN 'tier_mid' WHEN price < 200 THEN 'tier_premium'
                ELSE 'tier_luxury' END AS tier_feature,
           'season_' || coalesce(season, 'unknown') AS season_feature,
           'cat_' || coalesce(category, 'unknown') AS category_feature,
           if(discount_rate >= 0.15, 0, 1) AS is_full_price, if(is_drop, 1, 0) AS is_drop
    FROM ({PRODUCTS})
)
"""

_PRODUCT_ENTRIES = f"""
SELECT * FROM (
    SELECT product_id,
           unnest([tier_feature, season_feature, category_feature,
                   if(is_full_price = 1, 'is_full_price', NULL), if(is_drop = 1, 'is_drop', NULL)])
               AS feature
    FROM ({PRODUCT_FEATURES})
) WHERE feature IS NOT NULL
"""

TASTE_PROFILES = f"""
WITH weighed AS (
    SELECT customer_id, product_id,
           ln(1 + quantity * revenue) * if(discount >= 0.40, 0.3, 1) AS weight
    FROM ({CUSTOMER_LINES}) SEMI JOIN product_catalog USING (product_id)
    WHERE quantity * revenue > 0
)
SELECT customer_id, feature, sum(weight) / any_value(whole) AS affinity
FROM (SELECT *, sum(weight) OVER (PARTITION BY customer_id) AS whole FROM weighed)
JOIN ({_PRODUCT_ENTRIES}) USING (product_id) GROUP BY ALL
"""

_COSINES = f"""
WITH profiles AS ({TASTE_PROFILES}),
products AS (
    SELECT *, min(product_id) OVER (PARTITION BY tier_feature, season_feature, category_feature,
                                                 is_full_price, is_drop) AS twin
    FROM ({PRODUCT_FEATURES})
), dots AS (
    SELECT customer_id, product_id AS twin, sum(affinity) AS dot
    FROM profiles JOIN ({_PRODUCT_ENTRIES}) USING (feature)
    WHERE product_id IN (SELECT twin FROM products) GROUP BY ALL
)
SELECT customer_id, product_id, season_feature, is_full_price,
       coalesce(dot, 0) / (norm * sqrt(3 + is_full_price + is_drop)) AS similarity,
       round(similarity, 9) AS score
FROM (SELECT customer_id, sqrt(sum(affinity * affinity)) AS norm,
             unnest((SELECT list(DISTINCT twin) FROM products)) AS twin
      FROM profiles GROUP BY customer_id)
LEFT JOIN dots USING (customer_id, twin)
JOIN products USING (twin)
"""

UNBOUGHT_COSINES = f"""
SELECT * FROM ({_COSINES}) ANTI JOIN transaction_log USING (customer_id, product_id)
"""

CANDIDATE_SIMILARITY = f"""
SELECT customer_id, product_id, similarity
FROM ({_COSINES}) SEMI JOIN rec_candidates USING (customer_id, product_id)
"""


def _content_recommendations(condition: str) -> str:
    eligible_sql = f"SELECT * FROM ({UNBOUGHT_COSINES}) WHERE {condition}"
    ranked_sql = rank_within_groups(
        eligible_sql, "customer_id", SCORE_ORDER, "rank <= 10"
    )
    return f"SELECT customer_id, rank, product_id, score FROM ({ranked_sql})"


CONTENT_RECOMMENDATIONS = _content_recommendations("true")

FILTERED_CONTENT_RECOMMENDATIONS = _content_recommendations(
    """is_full_price = 1 AND (season_feature = 'season_SS'
                              OR NOT EXISTS (FROM product_catalog WHERE season = 'SS'))"""
)

_UNSOLD_COSINES = (
    f"SELECT * FROM ({_COSINES}) ANTI JOIN transaction_log USING (product_id)"
)

NEW_PRODUCT_AUDIENCES = f"""
SELECT product_id, rank, customer_id, score
FROM ({rank_within_groups(_UNSOLD_COSINES, "product_id", "score DESC, customer_id", "rank <= 100")})
"""

MULTIPLIERS = f"""
SELECT product_id, quadrant,
       (if(discount_rate >= 0.40, outlet, full_price) * extra)::DOUBLE AS multiplier,
       (if(is_outlet, outlet, full_price) * extra)::DOUBLE AS multiplier_by_flag
FROM (
    SELECT *, if(is_drop, limited, 1.0) * if(margin_pct >= 45, high_margin, 1.0) AS extra
    FROM (SELECT *, unnest(['PROTECT', 'INVEST', 'HARVEST', 'REDUCE']) AS quadrant,
                 unnest([1.0, 1.5, 1.1, 0.7]) AS full_price, unnest([1.0, 0.4, 0.8, 1.5]) AS outlet,
                 unnest([1.1, 1.3, 1.0, 0.8]) AS limited,
                 unnest([1.0, 1.2, 1.4, 0.9]) AS high_margin
          FROM ({PRODUCTS}))
)
"""


def rerank_sql(
    candidates_sql: str,
    partition_by: str,
    condition: str = "true",
    ties: str = "product_id",
) -> str:
    """Return SQL that adds ``reranked_score`` to the candidates and recomputes ``rank``.

    ``candidates_sql`` must include a ``quadrant`` column.
    """

    def min_max_scale(expr: str) -> str:
        low, high = (
            f"{agg}({expr}) OVER (PARTITION BY {partition_by})"
            for agg in ("min", "max")
        )
        return (
            f"if({high} > {low}, ({expr} - {low}) / ({high} - {low}), 0.5 + 0 * {expr})"
        )

    blended_sql = f"""
    SELECT *, round_even(1e9 * (0.7 * {min_max_scale("score")}
                                + 0.3 * greatest(0, {min_max_scale("boost")} - 0.5)), 0) / 1e9
                  AS reranked_score
    FROM (SELECT lists.*, coalesce(multiplier, 1) AS boost
          FROM ({candidates_sql}) lists LEFT JOIN ({MULTIPLIERS}) USING (product_id, quadrant))
    """
    return rank_within_groups(
        blended_sql, partition_by, f"reranked_score DESC, {ties}", condition
    )


_CANDIDATES = f"""
SELECT * REPLACE ({finite_or_null("score")} AS score) FROM rec_candidates WHERE customer_id IS NOT NULL
"""
_TIE_BREAKERS = "product_id, placement, score DESC"
_ALL_INVEST = f"SELECT *, 'INVEST' AS quadrant FROM ({_CANDIDATES})"

RERANKED_FOR_INVEST = f"""
SELECT customer_id, rank, product_id, score, placement, reranked_score
FROM ({rerank_sql(_ALL_INVEST, "customer_id", ties=_TIE_BREAKERS)})
"""

_OWN_QUADRANTS = f"""
SELECT c.*, coalesce(quadrant, 'PROTECT') AS quadrant
FROM ({_CANDIDATES}) c LEFT JOIN ({PROFIT_MAP}) USING (customer_id)
"""

RERANKED_BY_QUADRANT = f"""
SELECT customer_id, rank, product_id, score, placement, reranked_score, quadrant
FROM ({rerank_sql(_OWN_QUADRANTS, "customer_id", ties=_TIE_BREAKERS)})
"""

_SCORED = f"SELECT * FROM ({RERANKED_BY_QUADRANT}) WHERE score IS NOT NULL"

RERANK_IMPACT = f"""
SELECT quadrant, stage, count(*) AS slots, avg(score) AS avg_score,
       count(*) FILTER (discount_rate >= 0.40) / slots AS outlet_share,
       avg(margin_pct) AS avg_margin_pct
FROM (SELECT *, 'after' AS stage FROM ({_SCORED}) WHERE rank <= 10
      UNION ALL BY NAME
      SELECT *, 'before' AS stage
      FROM ({rank_within_groups(_SCORED, "customer_id", f"score DESC, {_TIE_BREAKERS}", "rank <= 10")}))
LEFT JOIN ({PRODUCTS}) USING (product_id)
GROUP BY quadrant, stage
"""

_ROUTED_CANDIDATES = f"""
SELECT customer_id, product_id, score, route AS source, quadrant
FROM (SELECT *, 'collaborative' AS route FROM ({ELIGIBLE_CANDIDATES})
      UNION ALL BY NAME
      SELECT *, 'content_based' AS route FROM ({UNBOUGHT_COSINES}))
JOIN ({ROUTES}) USING (customer_id, route)
JOIN ({PROFIT_MAP}) USING (customer_id)
WHERE route = 'collaborative' OR quadrant != 'INVEST' OR is_full_price = 1
"""
_SHORTLISTS = rank_within_groups(
    _ROUTED_CANDIDATES, "customer_id", SCORE_ORDER, "rank <= 20"
)

HYBRID_RECOMMENDATIONS = f"""
SELECT customer_id, rank, product_id, score, reranked_score, source, quadrant
FROM ({rerank_sql(_SHORTLISTS, "customer_id", "rank <= 10")})
"""

PRODUCT_EXPOSURE = f"""
SELECT product_id, bool_or(c.product_id IS NOT NULL) AS is_listed, count(rank) AS lists,
       count(*) FILTER (rank = 1) AS first_places, avg(rank) AS avg_rank
FROM product_catalog c FULL JOIN ({HYBRID_RECOMMENDATIONS}) USING (product_id) GROUP BY ALL
"""

_PRODUCT_COSINES = f"""
WITH bought AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM ({INTERACTIONS}))
SELECT one.product_id, other.product_id AS also_product_id, count(*) AS shared_buyers,
       round(count(*) / sqrt(any_value(one.buyers * other.buyers)), 9) AS similarity
FROM bought one JOIN bought other USING (customer_id)
WHERE other.product_id != one.product_id
  AND other.product_id IN (SELECT product_id FROM product_catalog)
GROUP BY ALL
"""

ALSO_BOUGHT = f"""
SELECT product_id, rank, also_product_id, shared_buyers, similarity
FROM ({rank_within_groups(_PRODUCT_COSINES, "product_id", "similarity DESC, also_product_id", "rank <= 10")})
"""

_UNBOUGHT_BY_POPULARITY = f"""
SELECT * FROM (
    SELECT customer_id, unnest((SELECT list(sold) FROM (
        SELECT product_id, count(*) AS score FROM ({INTERACTIONS}) GROUP BY ALL) sold
    ), recursive := true)
    FROM (SELECT DISTINCT customer_id FROM ({INTERACTIONS}))
) ANTI JOIN transaction_log USING (customer_id, product_id)
"""

_MODEL_FREE_RECOMMENDATIONS = f"""
SELECT 'content_based' AS method, * FROM ({CONTENT_RECOMMENDATIONS})
UNION ALL BY NAME
SELECT 'best_sellers' AS method, *
FROM ({rank_within_groups(_UNBOUGHT_BY_POPULARITY, "customer_id", SCORE_ORDER, "rank <= 10")})
"""

# Excludes the launch backtest's collaborative rows, which require a fitted model.
MODEL_FREE_BACKTEST = f"""
WITH launch AS (
    SELECT {SEASON_START} FROM (SELECT max(order_date) AS order_date FROM transaction_log)
), history AS (
    SELECT * FROM transaction_log WHERE product_id IS NOT NULL AND order_date < (FROM launch)
), tested AS (
    SELECT unnest(['content_based', 'best_sellers']) AS method, customer_id,
           list(DISTINCT product_id) AS targets
    FROM transaction_log SEMI JOIN history USING (customer_id)
    ANTI JOIN history USING (customer_id, product_id)
    WHERE product_id IS NOT NULL AND order_date >= (FROM launch) GROUP BY customer_id
)
SELECT method, customer_id, len(targets) AS n_targets,
       coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS products,
       (count(*) FILTER (product_id IN targets))::INT AS hits, hits / n_targets AS recall,
       coalesce(sum(1 / log2(rank + 1)) FILTER (product_id IN targets), 0)
           / list_sum([1 / log2(place + 2) FOR place IN range(least(10, len(targets)))]) AS ndcg
FROM tested LEFT JOIN ({with_transaction_log("FROM history", _MODEL_FREE_RECOMMENDATIONS)}) USING (method, customer_id)
GROUP BY method, customer_id, targets
"""
