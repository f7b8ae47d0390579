"""DuckDB reference SQL for the cost queries."""

from hemline.queries.common_sql import (
    CUSTOMER_LINES,
    SNAPSHOT,
    divide_half_even,
    rounded_mean,
    rounded_sum,
    total,
    elapsed_days,
)
from hemline.queries.segments_sql import RFM_SCORES

_COST_PER_RETURN = """12.00 * CASE category WHEN 'dresses' THEN 1.20 WHEN 'outerwear' THEN 1.15
    WHEN 'footwear' THEN 1.10 WHEN 'accessories' THEN 0.70 ELSE 1.00 END"""

_RETURN_RATE = """CASE category WHEN 'dresses' THEN 0.38 WHEN 'footwear' THEN 0.32
    WHEN 'tops' THEN 0.28 WHEN 'outerwear' THEN 0.22 WHEN 'accessories' THEN 0.10 ELSE 0.25 END"""

RETURN_COSTS = f"""
SELECT customer_id, {total(f"n_returns * {_COST_PER_RETURN}")}::DOUBLE AS cost_recorded,
       {total(f"quantity * {_RETURN_RATE} * {_COST_PER_RETURN}")}::DOUBLE AS cost_by_category,
       {total("quantity * 0.25 * 12.00")}::DOUBLE AS cost_flat
FROM ({CUSTOMER_LINES}) GROUP BY ALL
"""

SERVICE_COSTS = f"""
SELECT customer_id, {total("6.50 * logged")}::DOUBLE AS cost_logged,
       {total("6.50 * estimated")}::DOUBLE AS cost_estimated
FROM (SELECT customer_id, 0.3 * if(is_drop, 2.5, 1) AS estimated FROM transaction_log
      UNION ALL BY NAME
      SELECT customer_id, n_contacts AS logged FROM service_contacts)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

_FIRST_CHANNELS = f"""
SELECT customer_id, first_channel,
       CASE first_channel WHEN 'paid_social' THEN 45 WHEN 'paid_search' THEN 38
            WHEN 'store' THEN 25 WHEN 'referral' THEN 20 WHEN 'email' THEN 12
            WHEN 'organic' THEN 8 ELSE 35 END::DOUBLE AS cac,
       {elapsed_days("first_order", SNAPSHOT)} AS tenure_days
FROM (SELECT customer_id, min(order_date) AS first_order,
             any_value(channel ORDER BY order_date NULLS LAST, channel) AS first_channel
      FROM ({CUSTOMER_LINES}) GROUP BY ALL)
"""

ACQUISITION_COSTS = f"""
SELECT *, round(greatest(0, cac * (12 - tenure_days / 30.44) / 12), 6) AS cost_acquisition
FROM ({_FIRST_CHANNELS})
"""


def _customer_costs(service_cost_expr: str, join_type: str) -> str:
    return f"""
    WITH bought AS (
        SELECT customer_id, {total("revenue")} AS gross,
               {total("8.50 * if(coalesce(is_outlet, discount >= 0.40), 0.70, 1)")} AS fulfilment,
               {total("revenue * discount")} AS discounts
        FROM ({CUSTOMER_LINES}) GROUP BY ALL
    ), parts AS (
        SELECT customer_id, coalesce(fulfilment, 0)::DOUBLE AS cost_fulfilment,
               coalesce(cost_recorded, 0) AS cost_returns, {service_cost_expr} AS cost_service,
               coalesce(cost_acquisition, 0) AS cost_acquisition,
               coalesce(discounts, 0)::DOUBLE AS cost_discounts, gross, segment
        FROM ({SERVICE_COSTS}) {join_type} JOIN bought USING (customer_id)
        LEFT JOIN ({RETURN_COSTS}) USING (customer_id)
        LEFT JOIN ({ACQUISITION_COSTS}) USING (customer_id)
        LEFT JOIN ({RFM_SCORES}) USING (customer_id)
    )
    SELECT * EXCLUDE (gross, segment, spent), spent::DOUBLE AS total_cost_to_serve,
           gross::DOUBLE AS gross_revenue, segment, (gross - spent)::DOUBLE AS gross_margin,
           {divide_half_even("100 * spent", "gross", 1)} AS cts_pct_revenue
    FROM (SELECT *, (cost_fulfilment + cost_returns + cost_service + cost_acquisition
                     + cost_discounts)::DECIMAL(28, 6) AS spent
          FROM parts)
    """


CUSTOMER_COSTS = _customer_costs("cost_estimated", "INNER")

LOGGED_CUSTOMER_COSTS = _customer_costs(
    "if(EXISTS (FROM service_contacts), cost_logged, cost_estimated)", "LEFT"
)

COSTS_BY_SEGMENT = f"""
SELECT *, {divide_half_even("100 * total_margin", "total_revenue", 1)} AS margin_pct
FROM (
    SELECT segment, count(*) AS customers, {rounded_sum("gross_revenue")} AS total_revenue,
           {rounded_sum("total_cost_to_serve")} AS total_cts, {rounded_sum("gross_margin")} AS total_margin,
           {rounded_mean("total_cost_to_serve")} AS avg_cts_per_customer,
           {rounded_mean("cts_pct_revenue")} AS avg_cts_pct,
           {rounded_mean("cost_fulfilment")} AS avg_cost_fulfilment,
           {rounded_mean("cost_returns")} AS avg_cost_returns,
           {rounded_mean("cost_service")} AS avg_cost_service,
           {rounded_mean("cost_discounts")} AS avg_cost_discounts
    FROM ({CUSTOMER_COSTS}) GROUP BY segment
)
"""

MARGIN_BRIDGE = f"""
WITH entries AS (
    SELECT segment, unnest(range(1, 8))::INT AS step_no,
           unnest(['gross_revenue', 'cost_fulfilment', 'cost_returns', 'cost_service',
                   'cost_acquisition', 'cost_discounts', 'margin']) AS step,
           unnest([gross_revenue, -cost_fulfilment, -cost_returns, -cost_service, -cost_acquisition,
                   -cost_discounts, coalesce(gross_revenue, 0) - total_cost_to_serve]) AS entry
    FROM (SELECT * EXCLUDE (segment), unnest([coalesce(segment, 'no_purchases'), 'all']) AS segment
          FROM ({LOGGED_CUSTOMER_COSTS}))
)
SELECT segment, step_no, step, summed::DOUBLE AS amount,
       if(step_no = 7, summed, sum(summed) OVER (PARTITION BY segment ORDER BY step_no))::DOUBLE
           AS balance
FROM (SELECT segment, step_no, step, {total("entry::DECIMAL(28, 6)")} AS summed
      FROM entries GROUP BY ALL)
"""

RETURN_RATES = f"""
SELECT category, channel, sum(quantity)::BIGINT AS pieces_sold,
       sum(n_returns)::BIGINT AS pieces_returned,
       pieces_returned / nullif(pieces_sold, 0) AS return_rate,
       ({_RETURN_RATE})::DOUBLE AS assumed_rate,
       {total(f"(n_returns - quantity * {_RETURN_RATE}) * {_COST_PER_RETURN}")}::DOUBLE AS cost_gap
FROM transaction_log WHERE quantity IS NOT NULL AND n_returns IS NOT NULL
GROUP BY category, channel
"""
