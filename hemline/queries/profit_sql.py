"""DuckDB reference SQL for the profit map and campaign queries."""

from hemline.queries.common_sql import (
    CUSTOMER_LINES,
    SNAPSHOT,
    divide_half_even,
    rounded_mean,
    rounded_sum,
    total,
    elapsed_days,
)
from hemline.queries.costs_sql import ACQUISITION_COSTS, CUSTOMER_COSTS
from hemline.queries.segments_sql import RFM_SCORES
from hemline.queries.value_sql import VALUE_TIERS

# A margin is below percentile p iff the highest zero-based position among its ties is < (n - 1) * p.
PROFIT_BANDS = f"""
SELECT customer_id, gross_margin,
       CASE WHEN gross_margin < 0 THEN 'negative' WHEN place < 0.30 * others THEN 'low'
            WHEN place < 0.70 * others THEN 'medium' ELSE 'high' END AS profitability_band
FROM (SELECT *, count(*) OVER (PARTITION BY gross_margin < 0 ORDER BY gross_margin) - 1 AS place,
             count(*) OVER (PARTITION BY gross_margin < 0) - 1 AS others
      FROM ({CUSTOMER_COSTS}))
"""


def _min_max_scale(expr: str) -> str:
    low = f"min({expr}) OVER ()"
    high = f"max({expr}) OVER ()"
    return f"coalesce(({expr} - {low}) / nullif({high} - {low}, 0), 0.5)"


PROFIT_MAP = f"""
WITH placed AS (
    SELECT customer_id, rfm_score, s.segment, r, f, m, predicted_ltv_12m,
           coalesce(ltv_tier, 'bronze') AS ltv_tier, gross_revenue, c.gross_margin,
           total_cost_to_serve, cts_pct_revenue, profitability_band,
           CASE WHEN ltv_tier IN ('gold', 'platinum')
                THEN if(profitability_band IN ('medium', 'high'), 'PROTECT', 'INVEST')
                ELSE if(profitability_band IN ('medium', 'high'), 'HARVEST', 'REDUCE')
           END AS quadrant,
           400 * {_min_max_scale("coalesce(predicted_ltv_12m, 0)")} + 400 * {_min_max_scale("c.gross_margin")}
               + 200 * {_min_max_scale("rfm_score")} AS tenths
    FROM ({RFM_SCORES}) s
    JOIN ({CUSTOMER_COSTS}) c USING (customer_id)
    JOIN ({PROFIT_BANDS}) USING (customer_id)
    LEFT JOIN ({VALUE_TIERS}) USING (customer_id)
)
SELECT placed.* EXCLUDE (tenths), quadrant_action,
       round_even(round(tenths, 10), 0) / 10 AS profit_score
FROM placed LEFT JOIN campaign_playbook USING (quadrant)
"""

_PCT_OF_BASE = divide_half_even("100 * customers", "sum(customers) OVER ()", 1)

QUADRANT_SUMMARY = f"""
SELECT quadrant, customers, {_PCT_OF_BASE} AS pct_of_base, * EXCLUDE (quadrant, customers)
FROM (
    SELECT quadrant, count(*) AS customers, {rounded_mean("predicted_ltv_12m")} AS avg_predicted_ltv,
           {rounded_mean("gross_margin")} AS avg_gross_margin,
           {rounded_sum("gross_margin")} AS total_gross_margin,
           {rounded_mean("profit_score")} AS avg_profit_score,
           {rounded_mean("total_cost_to_serve")} AS avg_cts, any_value(quadrant_action) AS action
    FROM ({PROFIT_MAP}) GROUP BY quadrant
)
"""

QUADRANT_DISTRIBUTION = f"""
SELECT *, {_PCT_OF_BASE} AS pct_of_base
FROM (
    SELECT quadrant, count(customer_id) AS customers
    FROM (SELECT unnest(['PROTECT', 'INVEST', 'HARVEST', 'REDUCE']) AS quadrant)
    LEFT JOIN ({PROFIT_MAP}) USING (quadrant) GROUP BY quadrant
)
"""

SEGMENT_CROSSTAB = f"""
SELECT segment, quadrant, count(*) AS customers, {rounded_mean("profit_score")} AS avg_profit_score,
       {rounded_sum("gross_margin")} AS total_margin
FROM ({PROFIT_MAP}) GROUP BY segment, quadrant
"""

_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY quadrant ORDER BY profit_score DESC, customer_id)::INT
              AS rank
FROM ({PROFIT_MAP})
"""

TOP_TARGETS = f"SELECT * FROM ({_RANKED}) WHERE quadrant = 'INVEST' AND rank <= 100"

CAMPAIGN_BRIEFS = f"""
SELECT customer_id, segment, quadrant, profit_score, predicted_ltv_12m, ltv_tier, gross_revenue,
       gross_margin, cts_pct_revenue, rfm_score, r, f, m, profitability_band, rank,
       campaign_objective, campaign_tactics, campaign_kpis
FROM ({_RANKED})
LEFT JOIN (SELECT quadrant, objective AS campaign_objective,
                  coalesce(array_to_string(tactics, ' | '), '') AS campaign_tactics,
                  coalesce(array_to_string(kpis, ' | '), '') AS campaign_kpis
           FROM campaign_playbook) USING (quadrant)
WHERE rank <= 500
"""

SEGMENT_REPORT = f"""
SELECT *, {divide_half_even("100 * total_margin", "total_revenue", 1)} AS margin_pct,
       {divide_half_even("100 * total_revenue", "sum(total_revenue) OVER ()", 1)} AS revenue_share_pct
FROM (
    SELECT segment, quadrant, count(*) AS customers, {rounded_mean("profit_score")} AS avg_profit_score,
           {rounded_mean("predicted_ltv_12m")} AS avg_ltv, {rounded_sum("gross_revenue")} AS total_revenue,
           {rounded_sum("gross_margin")} AS total_margin, {rounded_mean("cts_pct_revenue")} AS avg_cts_pct
    FROM ({PROFIT_MAP}) GROUP BY segment, quadrant
)
"""

QUADRANT_KPIS = f"""
SELECT quadrant, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (orders >= 2) / customers AS repeat_rate,
       {total("if(discount < 0.15, revenue, NULL)")} / nullif({total("revenue")}, 0)
           AS full_price_share,
       sum(n_returns) FILTER (quantity IS NOT NULL)
           / nullif(sum(quantity) FILTER (n_returns IS NOT NULL), 0) AS return_rate,
       {total("if(discount >= 0.40, revenue * (1 - discount), NULL)")}::DOUBLE AS outlet_net_revenue
FROM ({CUSTOMER_LINES})
JOIN (SELECT customer_id, count(DISTINCT order_date) AS orders FROM transaction_log GROUP BY ALL)
    USING (customer_id)
JOIN ({PROFIT_MAP}) USING (customer_id)
GROUP BY quadrant
"""

CHANNEL_VALUE = f"""
SELECT first_channel, count(*) AS customers,
       count(*) FILTER (quadrant = 'PROTECT') AS protect_customers, sum(cac) AS total_cac,
       {total("gross_margin::DECIMAL(28, 6)")}::DOUBLE AS total_margin,
       {total("predicted_ltv_12m::DECIMAL(28, 6)")}::DOUBLE AS total_ltv,
       total_ltv / total_cac AS ltv_to_cac
FROM ({PROFIT_MAP}) JOIN ({ACQUISITION_COSTS}) USING (customer_id) GROUP BY first_channel
"""

AUDIENCES = f"""
WITH members AS (
    SELECT customer_id, quadrant, {elapsed_days("last_order", SNAPSHOT)} AS days_since_purchase
    FROM ({PROFIT_MAP})
    JOIN (SELECT customer_id, max(order_date) AS last_order FROM transaction_log GROUP BY ALL)
        USING (customer_id)
)
SELECT 'loyalty_tier' AS audience, * FROM members WHERE quadrant = 'PROTECT'
UNION ALL SELECT 'full_price_migration', * FROM members WHERE quadrant = 'INVEST'
UNION ALL SELECT 'reactivation', * FROM members
          WHERE quadrant = 'HARVEST' AND days_since_purchase > 90
UNION ALL SELECT 'lookalike_exclusion', * FROM members WHERE quadrant IN ('HARVEST', 'REDUCE')
"""
