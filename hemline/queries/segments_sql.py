"""DuckDB reference SQL for the RFM queries."""

from hemline.queries.common_sql import (
    CUSTOMER_LINES,
    LINES,
    SEASON_START,
    SNAPSHOT,
    rounded_mean,
    rounded_sum,
    total,
    elapsed_days,
)

_DEFAULT_SEGMENTS = """
CASE WHEN outlet_ratio >= 0.80 THEN 'outlet_only'
     WHEN least(r, f, m) >= 4 THEN 'champions'
     WHEN least(r, f, m) >= 3 THEN 'loyal'
     WHEN r <= 2 AND least(f, m) >= 3 THEN 'at_risk'
     WHEN greatest(r, f, m) <= 2 THEN 'lost'
     ELSE 'other' END
"""


def _measures(
    lines_sql: str, window_days: int = 90, outlet_discount: str = "0.40"
) -> str:
    """Return SQL that computes RFM measures per customer and snapshot.

    ``lines_sql`` must include a ``snapshot`` column, which identifies the scoring population.
    """
    return f"""
    SELECT snapshot, customer_id,
           if(standing = 0, {elapsed_days("last_core", "snapshot")}, 0) AS recency_days,
           frequency, monetary, total_orders, outlet_orders,
           if(total_orders = 0, 0, outlet_orders / total_orders) AS outlet_ratio, standing
    FROM (
        SELECT snapshot, customer_id, max(order_date) FILTER (core) AS last_core,
               CASE WHEN last_core >= snapshot - INTERVAL {window_days} DAY THEN 0
                    WHEN bool_or(core) THEN 1 ELSE 2 END AS standing,
               count(DISTINCT order_date) FILTER (core) AS frequency,
               {total("if(core, revenue * (1 - discount_rate), NULL)")}::DOUBLE AS monetary,
               count(order_date) AS total_orders,
               count(order_date) FILTER (NOT core) AS outlet_orders
        FROM (SELECT *, discount < {outlet_discount} AS core FROM ({lines_sql}))
        WHERE customer_id IS NOT NULL
        GROUP BY snapshot, customer_id
    )
    """


def _scores(
    measures_sql: str,
    buckets: int = 5,
    score: str = "0.35 * r + 0.35 * f + 0.30 * m",
    segments: str = _DEFAULT_SEGMENTS,
    recency_order: str = "recency_days",
) -> str:
    def assign_bucket(order_by: str) -> str:
        rank = f"row_number() OVER (PARTITION BY snapshot ORDER BY {order_by}, standing, customer_id)"
        denominator = "greatest(count(*) OVER (PARTITION BY snapshot) - 1, 1)"
        return f"greatest(1, ceil({buckets} * ({rank} - 1) / {denominator}))::INT"

    return f"""
    SELECT *, ({score})::DOUBLE AS rfm_score, {segments} AS segment
    FROM (SELECT *, {buckets + 1} - {assign_bucket(recency_order)} AS r, {assign_bucket("frequency")} AS f,
                 {assign_bucket("monetary")} AS m
          FROM ({measures_sql}))
    """


_CURRENT_MEASURES = _measures(f"SELECT *, {SNAPSHOT} AS snapshot FROM ({LINES})")

RFM_MEASURES = f"SELECT * EXCLUDE (snapshot, standing) FROM ({_CURRENT_MEASURES})"

RFM_SCORES = (
    f"SELECT * EXCLUDE (snapshot, standing) FROM ({_scores(_CURRENT_MEASURES)})"
)

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, {rounded_mean("rfm_score")} AS avg_rfm_score,
       {rounded_mean("recency_days")} AS avg_recency_days, {rounded_mean("frequency")} AS avg_frequency,
       {rounded_mean("monetary")} AS avg_monetary, {rounded_sum("monetary")} AS total_revenue
FROM ({RFM_SCORES}) GROUP BY segment
"""

LAPSED_LAST_SCORES = f"""
SELECT customer_id, standing > 0 AS lapsed, r, f, m, rfm_score, segment
FROM ({_scores(_CURRENT_MEASURES, recency_order="standing, recency_days")})
"""

_HALF_YEAR_SCORES = _scores(
    _measures(
        f"SELECT *, TIMESTAMP '2025-06-10' AS snapshot FROM ({LINES})", 180, "0.30"
    ),
    buckets=4,
    score="0.5 * r + 0.2 * f + 0.3 * m",
    segments="""CASE WHEN outlet_ratio >= 0.60 THEN 'outlet_only'
                     WHEN least(r, f, m) >= 3 THEN 'champions' WHEN m = 4 THEN 'big_spenders'
                     WHEN r = 1 THEN 'fading' ELSE 'other' END""",
)
HALF_YEAR_SCORES = f"SELECT * EXCLUDE (snapshot, standing) FROM ({_HALF_YEAR_SCORES})"

_SEASON_LINES = f"""
SELECT *, max(order_date) OVER (PARTITION BY season_start) + INTERVAL 1 DAY AS snapshot
FROM (SELECT *, {SEASON_START} AS season_start FROM ({LINES}) WHERE order_date IS NOT NULL)
"""

SCORES_BY_SEASON = f"""
SELECT season_start, if(month(season_start) = 2, 'SS', 'AW') AS season, customer_id,
       recency_days, frequency, monetary, r, f, m, rfm_score, segment
FROM ({_scores(_measures(_SEASON_LINES))})
JOIN (SELECT DISTINCT snapshot, season_start FROM ({_SEASON_LINES})) USING (snapshot)
"""

_MONTHLY_LINES = f"""
SELECT * FROM ({LINES})
JOIN (SELECT (date_trunc('month', latest) - to_months(back::INT))::TIMESTAMP AS snapshot
      FROM (SELECT max(order_date) AS latest, unnest(range(12)) AS back FROM transaction_log))
    ON order_date < snapshot
"""

MONTHLY_SEGMENT_SIZES = f"""
SELECT snapshot::DATE AS snapshot_date, segment, count(*) AS customers,
       count(*) FILTER (standing = 0) AS active_customers,
       {total("monetary::DECIMAL(28, 6)")}::DOUBLE AS total_revenue
FROM ({_scores(_measures(_MONTHLY_LINES))}) GROUP BY ALL
"""

_EARLIER_LINES = f"""
SELECT * FROM (SELECT *, {SNAPSHOT} - INTERVAL 90 DAY AS snapshot FROM ({LINES}))
WHERE order_date < snapshot
"""

SEGMENT_MIGRATION = f"""
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_from
FROM (
    SELECT coalesce(earlier.segment, 'new') AS from_segment, today.segment AS to_segment,
           count(*) AS customers
    FROM ({RFM_SCORES}) today
    LEFT JOIN ({_scores(_measures(_EARLIER_LINES))}) earlier USING (customer_id)
    GROUP BY ALL
)
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, min(season_start) OVER (PARTITION BY customer_id) AS cohort_start
    FROM (SELECT *, {SEASON_START} AS season_start FROM ({CUSTOMER_LINES}))
    WHERE order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY ALL
)
SELECT cohort_start, season_start, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_customers AS retention,
       {total("revenue * (1 - discount)")}::DOUBLE AS net_revenue
FROM dated JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, season_start, cohort_customers
"""

EXACT_CUSTOMER_REACH = f"""
SELECT season_start, category, count(*) AS n_rows, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (discount >= 0.40) AS outlet_customers
FROM (SELECT *, {SEASON_START} AS season_start FROM ({CUSTOMER_LINES}))
WHERE order_date IS NOT NULL AND category IS NOT NULL
GROUP BY CUBE (season_start, category)
"""

SEASON_PROFILES = f"""
SELECT *, order_season != 'UNKNOWN' AND row_number() OVER (
              PARTITION BY customer_id, order_season = 'UNKNOWN'
              ORDER BY n_orders DESC, last_order_at DESC) = 1 AS is_main_season
FROM (SELECT customer_id,
             CASE WHEN month(order_date) >= 11 THEN 'HOLIDAY'
                  WHEN month(order_date) IN (9, 10, 1) THEN 'AW'
                  WHEN month(order_date) <= 7 THEN 'SS' ELSE 'UNKNOWN' END AS order_season,
             count(DISTINCT order_date) AS n_orders, max(order_date) AS last_order_at,
             {total("revenue * (1 - discount)")}::DOUBLE AS net_revenue
      FROM ({CUSTOMER_LINES}) GROUP BY ALL)
"""
