"""DuckDB reference SQL for the output summary of a saved targeting bundle."""

from hemline.queries.profit_sql import PROFIT_MAP, QUADRANT_DISTRIBUTION, SEGMENT_REPORT
from hemline.queries.recommendations_sql import HYBRID_RECOMMENDATIONS

BUNDLE_CONTENTS = f"""
SELECT 'customer_master' AS output_name, count(*) AS n_rows, 16 AS n_columns,
       count(DISTINCT customer_id) AS n_customers
FROM ({PROFIT_MAP})
UNION ALL
SELECT 'segment_report', count(*), 10, NULL FROM ({SEGMENT_REPORT})
UNION ALL
SELECT 'campaign_brief_' || lower(quadrant), least(customers, 500), 18, least(customers, 500)
FROM ({QUADRANT_DISTRIBUTION})
UNION ALL
SELECT 'recommendations', count(*), 7, count(DISTINCT customer_id)
FROM ({HYBRID_RECOMMENDATIONS}) HAVING count(*) > 0
"""
