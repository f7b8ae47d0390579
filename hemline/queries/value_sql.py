"""DuckDB SQL reference implementations of the lifetime value queries."""

from hemline.queries.common_sql import (
    CUSTOMER_LINES,
    SNAPSHOT,
    divide_half_even,
    rounded_mean,
    with_transaction_log,
    rounded_sum,
    total,
    elapsed_days,
)
from hemline.queries.segments_sql import RFM_SCORES

CATEGORY_AFFINITY = f"""
SELECT customer_id, category, amount::DOUBLE AS category_revenue,
       coalesce(amount / nullif(sum(amount) OVER (PARTITION BY customer_id), 0), 0)
           AS revenue_share
FROM (SELECT customer_id, category, {total("revenue")} AS amount
      FROM ({CUSTOMER_LINES}) WHERE category IS NOT NULL GROUP BY ALL)
"""

_CATEGORY_SHARES = ", ".join(
    f"""coalesce((SELECT revenue_share FROM affinity a
                  WHERE a.customer_id = s.customer_id AND category = '{category}'), 0)
        AS cat_share_{category}"""
    for category in (
        "accessories",
        "bottoms",
        "dresses",
        "footwear",
        "outerwear",
        "tops",
    )
)

FEATURES = f"""
WITH affinity AS ({CATEGORY_AFFINITY}),
spend AS (
    SELECT customer_id, min(order_date) AS first_order, count(DISTINCT order_date) AS orders,
           {total("revenue")} AS gross, {total("if(discount >= 0.40, revenue, NULL)")} AS outlet,
           {total("if(is_drop, revenue, NULL)")} AS drops
    FROM ({CUSTOMER_LINES}) GROUP BY ALL
), gaps AS (
    SELECT customer_id, avg({elapsed_days("previous", "order_date")}) AS mean_gap
    FROM (SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous
          FROM (SELECT DISTINCT customer_id, order_date FROM transaction_log
                WHERE order_date IS NOT NULL))
    GROUP BY ALL
)
SELECT customer_id, r, f, m, rfm_score, recency_days, frequency, monetary, outlet_ratio,
       coalesce({elapsed_days("first_order", SNAPSHOT)}, 0) AS tenure_days,
       if(month(first_order) BETWEEN 2 AND 7, 1, 0) AS first_season,
       coalesce(outlet / nullif(gross, 0), 0) AS outlet_revenue_share,
       coalesce(drops / nullif(gross, 0), 0) AS drop_revenue_share,
       coalesce(gross / nullif(orders, 0), 0) AS avg_order_value,
       coalesce(mean_gap, 0) AS avg_days_between_orders, {_CATEGORY_SHARES}
FROM ({RFM_SCORES}) s JOIN spend USING (customer_id) LEFT JOIN gaps USING (customer_id)
"""

PROXY_LABELS = f"""
SELECT customer_id, {total("revenue * (1 - discount)")}::DOUBLE AS proxy_label
FROM ({CUSTOMER_LINES}) GROUP BY ALL
"""

FORWARD_LABELS = f"""
SELECT customer_id, cutoff_at,
       {total("if(order_date >= cutoff_at, revenue * (1 - discount), NULL)")}::DOUBLE
           AS forward_revenue_12m
FROM (SELECT *, {SNAPSHOT} - INTERVAL 12 MONTH AS cutoff_at FROM ({CUSTOMER_LINES}))
GROUP BY customer_id, cutoff_at HAVING min(order_date) < cutoff_at
"""

_LTV_VALUES = """
SELECT customer_id, forward_revenue_12m AS predicted_ltv_12m
FROM ltv_labels WHERE isfinite(forward_revenue_12m)
"""

TRAINING_SET = f"""
SELECT customer_id, coalesce(predicted_ltv_12m, 0) AS label,
       CASE WHEN predicted_ltv_12m IS NULL THEN 'missing'
            WHEN label <= -1 THEN 'rejected' ELSE 'given' END AS label_status,
       ln(1 + if(label > -1, label, NULL)) AS target
FROM (SELECT DISTINCT customer_id FROM ({CUSTOMER_LINES})) LEFT JOIN ({_LTV_VALUES}) USING (customer_id)
"""

# A value is at or below quantile p if and only if at most (n - 1) * p values are smaller.
VALUE_TIERS = f"""
SELECT customer_id, predicted_ltv_12m,
       CASE WHEN below <= 0.40 * others THEN 'bronze' WHEN below <= 0.70 * others THEN 'silver'
            WHEN below <= 0.90 * others THEN 'gold' ELSE 'platinum' END AS ltv_tier
FROM (SELECT *, rank() OVER (ORDER BY predicted_ltv_12m) - 1 AS below,
             count(*) OVER () - 1 AS others
      FROM ({_LTV_VALUES}))
"""

VALUE_BY_SEGMENT = f"""
SELECT segment, count(*) AS customers, {rounded_mean("predicted_ltv_12m")} AS avg_ltv,
       {divide_half_even("quantile_cont(predicted_ltv_12m, 0.5)", "1", 2)} AS median_ltv,
       {rounded_sum("predicted_ltv_12m")} AS total_ltv,
       {divide_half_even("quantile_cont(predicted_ltv_12m, 0.9)", "1", 2)} AS p90_ltv
FROM ({_LTV_VALUES}) JOIN ({RFM_SCORES}) USING (customer_id) GROUP BY segment
"""

_FEATURE_VALUES = f"""
SELECT * FROM (
    UNPIVOT (SELECT customer_id, COLUMNS(* EXCLUDE customer_id)::DOUBLE FROM ({FEATURES}))
    ON COLUMNS(* EXCLUDE customer_id) INTO NAME feature VALUE value
) WHERE NOT starts_with(feature, 'cat_share_')
UNION ALL
SELECT customer_id, 'cat_share_' || category, revenue_share FROM ({CATEGORY_AFFINITY})
"""

_FEATURE_VALUES_A_YEAR_AGO = with_transaction_log(
    "SELECT * FROM transaction_log WHERE order_date < (FROM cutoff)",
    _FEATURE_VALUES.replace(SNAPSHOT, "(FROM cutoff)"),
)

FEATURE_DRIFT = f"""
WITH cutoff AS (SELECT {SNAPSHOT} - INTERVAL 12 MONTH),
known AS MATERIALIZED (
    SELECT false AS is_now, * FROM ({_FEATURE_VALUES_A_YEAR_AGO})
    UNION ALL SELECT true, * FROM ({_FEATURE_VALUES})
), filled AS (
    SELECT is_now, feature, round_even(coalesce(value, 0) * 1e9, 0) / 1e9 AS value
    FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM known WHERE NOT is_now)) AS feature
          FROM (SELECT DISTINCT is_now, customer_id FROM known))
    LEFT JOIN known USING (is_now, customer_id, feature)
), deciles AS (
    SELECT feature, [sorted[ceil(len(sorted) * k / 10)::INT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM filled WHERE NOT is_now
          GROUP BY feature)
), shares AS (
    SELECT feature,
           greatest(count_if(NOT is_now) / sum(count_if(NOT is_now)) OVER whole, 0.0001) AS b,
           greatest(count_if(is_now) / sum(count_if(is_now)) OVER whole, 0.0001) AS c
    FROM filled JOIN deciles USING (feature)
    GROUP BY feature, len(list_filter(cuts, lambda cut: cut < value))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT * FROM (SELECT feature, avg(value) FILTER (NOT is_now) AS baseline_mean,
                      avg(value) FILTER (is_now) AS current_mean FROM filled GROUP BY feature)
JOIN (SELECT feature, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY feature) USING (feature)
"""
