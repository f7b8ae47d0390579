"""SQL fragments shared by the DuckDB reference queries.

The reference queries use decimals, plain sorts and all-pairs scoring, where the library uses scaled
doubles, boundary lookups and tiling. They deliberately trade speed for an independent check.
"""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def total(amount: str) -> str:
    """Return SQL for a sum rounded to six decimal places, or 0 if there are no values."""
    return f"round(coalesce(sum({amount}), 0), 6)::DECIMAL(28, 6)"


def divide_half_even(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two scale-6 decimals, rounding half to even in integer arithmetic."""
    dividend = f"(({numerator})::DECIMAL(28, 6) * {10 ** (6 + digits)})::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(28, 6) * 1000000)::HUGEINT, 0)"
    quotient = f"(abs({dividend}) // abs({divisor}))"
    remainder = f"(abs({dividend}) % abs({divisor}))"
    round_up = f"(2 * {remainder} + {quotient} % 2 > abs({divisor}))::INT"
    return f"(sign({dividend}) * sign({divisor}) * ({quotient} + {round_up}))::DOUBLE / {10**digits}"


def rounded_mean(column: str) -> str:
    """Return SQL for the mean of the non-null values, rounded to two decimal places."""
    return divide_half_even(f"sum({column}::DECIMAL(28, 6))", f"count({column})", 2)


def rounded_sum(column: str) -> str:
    """Return SQL for the sum, rounded to two decimal places."""
    return divide_half_even(total(f"{column}::DECIMAL(28, 6)"), "1", 2)


def elapsed_days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::INT"


def with_transaction_log(source_query: str, query: str) -> str:
    """Rewrite ``query`` to read from ``source_query`` instead of ``transaction_log``."""
    rewritten = query.replace("transaction_log", "changed_log")
    return f"WITH changed_log AS ({source_query}) SELECT * FROM ({rewritten})"


SNAPSHOT = "(SELECT max(order_date) + INTERVAL 1 DAY FROM transaction_log)"

SEASON_START = """
CASE WHEN month(order_date) = 1 THEN make_date(year(order_date) - 1, 8, 1)
     WHEN month(order_date) <= 7 THEN make_date(year(order_date), 2, 1)
     ELSE make_date(year(order_date), 8, 1) END
"""

LINES = f"""
SELECT *, coalesce(discount_rate, 0) AS discount
FROM (
    SELECT * REPLACE (({finite_or_null("revenue")})::DECIMAL(22, 6) AS revenue,
                      ({finite_or_null("discount_rate")})::DECIMAL(12, 6) AS discount_rate)
    FROM transaction_log
)
"""

CUSTOMER_LINES = f"SELECT * FROM ({LINES}) WHERE customer_id IS NOT NULL"

PRODUCTS = f"""
SELECT * REPLACE ({finite_or_null("price")} AS price, {finite_or_null("discount_rate")} AS discount_rate,
                  {finite_or_null("margin_pct")} AS margin_pct)
FROM product_catalog
"""
