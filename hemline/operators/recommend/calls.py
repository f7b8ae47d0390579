"""Recommendation queries, the common input schema for all recommenders.

A query table has a unique key ``call``, the ``customer_id``, the ``quadrant`` whose strategy
applies, the list ``size`` and a ``seasons`` filter, where an empty array matches any season.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from hemline.functions.columns import column_or_default, string_column_or_null
from hemline.operators.history import aggregate
from hemline.operators.skew import skew_safe_join
from hemline.schemas import REQUESTS
from hemline.settings import QUADRANTS

DEFAULT_SIZE = 10
DEFAULT_QUADRANT = "PROTECT"
RECOMMENDATION_COLUMNS = ("customer_id", "rank", "product_id", "score")


def resolve_quadrant(quadrant: Column) -> Column:
    """Return the quadrant on an exact name match, otherwise the default, which intervenes least."""
    return when(quadrant.isin(*QUADRANTS), quadrant).otherwise(DEFAULT_QUADRANT)


def build_cohort(customers: DataFrame, quadrants: DataFrame | None = None) -> DataFrame:
    """Return distinct non-null customer IDs, with their ``quadrant`` where available.

    Quadrants are read from ``quadrants`` if given, otherwise from ``customers``. Conflicting
    quadrants for the same customer fail the job.
    """
    ids = customers.select("customer_id").dropna().distinct()
    source = customers if quadrants is None else quadrants
    if "quadrant" not in source.columns and quadrants is None:
        return ids
    conflict_error = raise_error(
        format_string("customer %s has two quadrants", "customer_id")
    )
    unique_quadrant = when(F.size("named") > 1, conflict_error).otherwise(
        get("named", 0)
    )
    quadrant_sets = aggregate(
        source, ["customer_id"], {"named": collect_set("quadrant")}
    )
    customer_quadrants = quadrant_sets.dropna().select(
        "customer_id", unique_quadrant.alias("quadrant")
    )
    return (
        customer_quadrants
        if quadrants is None
        else ids.join(customer_quadrants, "customer_id", "left")
    )


def build_cohort_queries(
    cohort: DataFrame, size: int = DEFAULT_SIZE, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Build one query per ``build_cohort`` row, keeping the raw quadrant as ``known_quadrant``."""
    return cohort.select(
        col("customer_id").alias("call"),
        "customer_id",
        string_column_or_null(cohort, "quadrant").alias("known_quadrant"),
        resolve_quadrant(string_column_or_null(cohort, "quadrant")).alias("quadrant"),
        lit(size).cast("bigint").alias("size"),
        lit(list(seasons or ())).cast("array<string>").alias("seasons"),
    )


def serve_requests(
    requests: DataFrame, recommend_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the recommendations from ``recommend_fn`` for each request, with its ``request_id``.

    Identical requests are deduplicated into one query, so a high-traffic customer is scored only a
    few times.
    """
    requests = REQUESTS.conform(requests)
    seasons = column_or_default(requests, "season_filter", None).cast("array<string>")
    query_params = {
        "quadrant": resolve_quadrant(string_column_or_null(requests, "asked_quadrant")),
        "size": coalesce(
            column_or_default(requests, "list_size", None), lit(DEFAULT_SIZE)
        ).cast("long"),
        "seasons": array_sort(
            array_distinct(array_compact(coalesce(seasons, array())))
        ),
    }
    valid_requests = (
        requests.withColumns(query_params)
        .where("customer_id IS NOT NULL AND size > 0")
        .withColumn("call", to_json(struct("customer_id", *query_params)))
    )
    recs = recommend_fn(
        valid_requests.select("call", "customer_id", *query_params).distinct()
    )
    item = struct(*(name for name in recs.columns if name != "call"))
    recs_by_query = aggregate(recs, ["call"], {"items": collect_list(item)})
    responses = skew_safe_join(
        valid_requests.select("request_id", "call"), recs_by_query, "call", "inner"
    )
    return responses.select("request_id", inline("items"))
