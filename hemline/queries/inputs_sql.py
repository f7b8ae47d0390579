"""DuckDB reference SQL for the input queries."""

from hemline.queries.common_sql import LINES, PRODUCTS, SNAPSHOT

ENRICHED_LINES = f"""
SELECT line_id, customer_id, order_date, season,
       CASE WHEN order_date IS NULL THEN 'UNKNOWN'
            WHEN month(order_date) BETWEEN 2 AND 7 THEN 'SS' ELSE 'AW' END AS order_season,
       discount >= 0.40 AS is_outlet,
       coalesce(is_drop, false) AS is_drop,
       revenue::DOUBLE * (1 - discount_rate::DOUBLE) AS net_revenue
FROM ({LINES})
"""

RUN_COVERAGE = f"""
SELECT {SNAPSHOT} AS snapshot_at, {SNAPSHOT}::DATE AS snapshot_date,
       count(DISTINCT customer_id) AS n_customers, count(*) AS n_transactions
FROM transaction_log
"""

EXCHANGED_CATALOG = f"""
SELECT * REPLACE (nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
                  nullif(category, '') AS category, nullif(season, '') AS season)
FROM ({PRODUCTS})
"""


def _quality_check_sql(check_name: str, table: str, failure_condition: str) -> str:
    source = f"({LINES})" if table == "transaction_log" else table
    return f"""
    SELECT '{check_name}' AS check_name, '{table}' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (fails) AS rows_failed
    FROM (SELECT {failure_condition} AS fails FROM {source} t)
    """


_CUSTOMER_NOT_IN_LOG = (
    "NOT EXISTS (FROM transaction_log l WHERE l.customer_id = t.customer_id)"
)
_PRODUCT_NOT_IN_CATALOG = (
    "NOT EXISTS (FROM product_catalog c WHERE c.product_id = t.product_id)"
)

QUALITY_CHECKS = " UNION ALL ".join(
    [
        _quality_check_sql(
            "missing_customer", "transaction_log", "customer_id IS NULL"
        ),
        _quality_check_sql("missing_date", "transaction_log", "order_date IS NULL"),
        _quality_check_sql("missing_revenue", "transaction_log", "revenue IS NULL"),
        _quality_check_sql("negative_revenue", "transaction_log", "revenue < 0"),
        _quality_check_sql(
            "discount_out_of_range", "transaction_log", "discount < 0 OR discount > 1"
        ),
        _quality_check_sql(
            "unknown_product",
            "transaction_log",
            f"product_id IS NOT NULL AND {_PRODUCT_NOT_IN_CATALOG}",
        ),
        _quality_check_sql(
            "repeated_line",
            "transaction_log",
            "row_number() OVER (PARTITION BY line_id) > 1",
        ),
        _quality_check_sql(
            "late_row", "transaction_log", "loaded_at > order_date + INTERVAL 48 HOUR"
        ),
        _quality_check_sql("label_without_history", "ltv_labels", _CUSTOMER_NOT_IN_LOG),
        _quality_check_sql(
            "label_too_low",
            "ltv_labels",
            "isfinite(forward_revenue_12m) AND forward_revenue_12m <= -1",
        ),
        _quality_check_sql(
            "contact_without_history", "service_contacts", _CUSTOMER_NOT_IN_LOG
        ),
    ]
)


def _field(header: str) -> str:
    return f"nullif(fields[list_position(headings, '{header}')], '')"


def _cast_field(header: str, sql_type: str) -> str:
    pattern = {
        "BIGINT": "-?[0-9]+",
        "INT": "-?[0-9]+",
        "DOUBLE": "-?[0-9]+([.][0-9]+)?",
        "BOOLEAN": "(?i)true|false|1|0",
        "TIMESTAMP": r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    }[sql_type]
    text = _field(header)
    is_finite = (
        f"isfinite(try_cast({text} AS DOUBLE))" if sql_type == "DOUBLE" else "true"
    )
    return f"if(regexp_full_match({text}, '{pattern}') AND {is_finite}, try_cast({text} AS {sql_type}), NULL)"


_HEADER_TYPES = {
    "customer_id": "BIGINT",
    "order_date": "TIMESTAMP",
    "revenue": "DOUBLE",
    "discount_rate": "DOUBLE",
    "quantity": "INT",
    "returns": "INT",
    "is_drop": "BOOLEAN",
    "is_outlet": "BOOLEAN",
}
_TYPED_COLUMNS = ", ".join(
    f'{_cast_field(name, sql_type)} AS "{name}"'
    for name, sql_type in _HEADER_TYPES.items()
)
_HAS_INVALID_VALUE = " OR ".join(
    f'{_field(name)} IS NOT NULL AND "{name}" IS NULL' for name in _HEADER_TYPES
)

_PARSED_EXPORTS = f"""
WITH split AS (
    SELECT *, [trim(if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f), ' ')
               FOR f IN [trim(g, ' ') FOR g IN
                         regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)]]
               AS fields,
           length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 AS open_quote
    FROM export_lines
), typed AS (
    SELECT body.*, headings, {_TYPED_COLUMNS},
           {_field("product_id")} AS product_id, {_field("category")} AS category,
           {_field("season")} AS season, {_field("channel")} AS channel
    FROM split body
    LEFT JOIN (SELECT file_name, fields AS headings FROM split WHERE line_no = 1 AND NOT open_quote)
        USING (file_name)
    WHERE line_no > 1 AND line_text != ''
)
SELECT *, CASE
    WHEN list_has_all(headings, ['customer_id', 'order_date', 'revenue']) IS NOT TRUE
        THEN 'bad_header'
    WHEN open_quote OR len(fields) != len(headings) THEN 'malformed'
    WHEN {_HAS_INVALID_VALUE} THEN 'bad_value'
    WHEN customer_id IS NULL OR order_date IS NULL OR revenue IS NULL THEN 'missing_value'
END AS reason
FROM typed
"""

ACCEPTED_EXPORT_LINES = f"""
SELECT file_name, line_no, customer_id, order_date, product_id, revenue, discount_rate, quantity,
       "returns" AS n_returns, category, season, channel, is_drop, is_outlet
FROM ({_PARSED_EXPORTS}) WHERE reason IS NULL
"""

REJECTED_EXPORT_LINES = f"""
SELECT file_name, line_no, reason, line_text FROM ({_PARSED_EXPORTS}) WHERE reason IS NOT NULL
"""
