"""Data quality checks for input rows that would be dropped, double-counted or distort results."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, when

from hemline.functions.dates import days
from hemline.operators.history import Aggregates, aggregate
from hemline.schemas import CONTACTS, LABELS, TRANSACTIONS

_LOG_TABLE_NAME = "transaction_log"
_LATE_AFTER_DAYS = 2


def quality_report(
    transactions: DataFrame,
    catalog: DataFrame | None = None,
    labels: DataFrame | None = None,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Return the failed row count for each check that applies to the given tables and columns."""
    lines = TRANSACTIONS.conform(transactions)
    customer_ids = lines.select("customer_id").distinct()
    reports = list(_transaction_log_checks(lines))
    if catalog is not None and "product_id" in lines.columns:
        catalog_ids = catalog.select("product_id").distinct()
        reports.append(
            _check_referential_integrity(
                lines, catalog_ids, _LOG_TABLE_NAME, "unknown_product", null_fails=False
            )
        )
    if labels is not None:
        label_checks = {"label_too_low": count_if(col("forward_revenue_12m") <= -1)}
        reports.append(
            _check_referential_integrity(
                labels, customer_ids, "ltv_labels", "label_without_history"
            )
        )
        reports.append(
            _build_check_report(
                LABELS.conform(labels), "ltv_labels", F.count("*"), label_checks
            )
        )
    if contacts is not None:
        conformed_contacts = CONTACTS.conform(contacts)
        reports.append(
            _check_referential_integrity(
                conformed_contacts,
                customer_ids,
                "service_contacts",
                "contact_without_history",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _transaction_log_checks(lines: DataFrame) -> Iterator[DataFrame]:
    failure_conditions = {
        "missing_customer": col("customer_id").isNull(),
        "missing_date": col("order_date").isNull(),
        "missing_revenue": col("revenue").isNull(),
        "negative_revenue": col("revenue") < 0,
    }
    if "discount_rate" in lines.columns:
        failure_conditions["discount_out_of_range"] = ~col("discount_rate").between(
            0, 1
        )
    if "loaded_at" in lines.columns:
        failure_conditions["late_row"] = col("loaded_at") > col("order_date") + days(
            _LATE_AFTER_DAYS
        )
    n_rows = F.count("*")
    yield _build_check_report(
        lines,
        _LOG_TABLE_NAME,
        n_rows,
        {name: count_if(condition) for name, condition in failure_conditions.items()},
    )
    if "line_id" in lines.columns:
        n_duplicates = F.count("line_id") - count_distinct("line_id")
        yield _build_check_report(
            lines, _LOG_TABLE_NAME, n_rows, {"repeated_line": n_duplicates}
        )


def _check_referential_integrity(
    df: DataFrame,
    valid_keys: DataFrame,
    table_name: str,
    check_name: str,
    null_fails: bool = True,
) -> DataFrame:
    """Count rows whose key is missing from ``valid_keys``, aggregating by key before the join."""

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    (key,) = valid_keys.columns
    counts = (
        df.groupBy(key)
        .count()
        .join(valid_keys.withColumn("known", lit(True)), key, "left")
    )
    is_orphan = col("known").isNull() & (col(key).isNotNull() | lit(null_fails))
    count = col("count")
    return _build_check_report(
        counts,
        table_name,
        sum_or_zero(count),
        {check_name: sum_or_zero(when(is_orphan, count))},
    )


def _build_check_report(
    df: DataFrame, table_name: str, n_checked: Column, failure_counts: Aggregates
) -> DataFrame:
    """Build one report row per check from aggregates that count checked and failed rows."""
    return (
        aggregate(df, [], {"rows_checked": n_checked, **failure_counts})
        .unpivot("rows_checked", list(failure_counts), "check_name", "rows_failed")
        .select(
            "check_name",
            lit(table_name).alias("table_name"),
            "rows_checked",
            "rows_failed",
        )
    )
