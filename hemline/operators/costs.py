"""Cost to serve: fulfilment, returns, service, acquisition and discounts per customer.

The first functions compute costs for a single order line. When an optional column is missing,
they fall back to an estimate based on the available columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    try_multiply,
    when,
)

from hemline.functions import purchases
from hemline.functions.columns import (
    first_match,
    map_lookup,
    column_or_default,
    string_column_or_null,
)
from hemline.functions.dates import DateLike, days, instant, elapsed_days
from hemline.functions.numbers import (
    clip,
    round_money,
    money_sum,
    percentage,
    rounded_mean,
    rounded_sum,
)
from hemline.operators.history import (
    CustomerHistory,
    Aggregates,
    aggregate,
    build_customer_history,
    customer_lines,
    resolve_snapshot,
)
from hemline.schemas import CONTACTS, CUSTOMER_COSTS, TRANSACTIONS
from hemline.settings import CostRates

COST_COMPONENTS = (
    "cost_fulfilment",
    "cost_returns",
    "cost_service",
    "cost_acquisition",
    "cost_discounts",
)

# Average month length, used to amortise acquisition cost.
_DAYS_PER_MONTH = 30.44

# Close to the maximum number of days an interval can hold.
_MAX_DATE_SENTINEL = 100_000_000


def fulfilment_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Return the pick, pack and ship cost. A missing outlet flag is inferred from the discount."""
    is_outlet = coalesce(
        column_or_default(lines, "is_outlet", None),
        purchases.is_outlet_priced(lines, rates.outlet_discount),
    )
    outlet_cost = rates.fulfilment_per_line * (1 - rates.outlet_fulfilment_saving)
    return when(is_outlet, outlet_cost).otherwise(rates.fulfilment_per_line)


def assumed_return_rate(lines: DataFrame, rates: CostRates) -> Column:
    """Look up the expected return rate for the line's category."""
    return map_lookup(
        string_column_or_null(lines, "category"),
        rates.return_rates,
        rates.default_return_rate,
    )


def _cost_per_return(lines: DataFrame, rates: CostRates) -> Column:
    multiplier = map_lookup(
        string_column_or_null(lines, "category"), rates.return_multipliers, 1.0
    )
    return multiplier * rates.return_per_piece


def recorded_return_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Compute the handling cost of recorded returns."""
    return col("n_returns") * _cost_per_return(lines, rates)


def expected_return_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Estimate the return handling cost from the category's return rate."""
    expected_returns = purchases.quantity(lines) * assumed_return_rate(lines, rates)
    return expected_returns * _cost_per_return(lines, rates)


def flat_return_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Estimate the return handling cost from the default return rate, ignoring category."""
    return purchases.quantity(lines) * (
        rates.default_return_rate * rates.return_per_piece
    )


def return_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Compute the return cost with the most accurate method the available columns support."""
    if "n_returns" in lines.columns:
        return recorded_return_cost(lines, rates)
    if "category" in lines.columns:
        return expected_return_cost(lines, rates)
    return flat_return_cost(lines, rates)


def estimated_service_cost(lines: DataFrame, rates: CostRates) -> Column:
    """Estimate a line's service cost. Limited releases have a higher contact rate."""
    base_cost = rates.contacts_per_line * rates.service_per_contact
    return when(
        purchases.is_drop(lines), base_cost * rates.drop_contact_factor
    ).otherwise(base_cost)


def logged_service_cost(rates: CostRates) -> Column:
    """Compute the cost of the contacts logged for one help-desk case."""
    return col("n_contacts") * float(rates.service_per_contact)


def discount_cost(lines: DataFrame) -> Column:
    """Compute the revenue lost to discounts."""
    return col("revenue") * purchases.discount(lines)


def line_amounts(lines: DataFrame, rates: CostRates) -> dict[str, Column]:
    """Return the line-level revenue and cost expressions, keyed by column name."""
    return {
        "cost_fulfilment": fulfilment_cost(lines, rates),
        "cost_returns": return_cost(lines, rates),
        "cost_service": estimated_service_cost(lines, rates),
        "cost_discounts": discount_cost(lines),
        "gross_revenue": col("revenue"),
    }


def channel_cac(channel: Column, rates: CostRates) -> Column:
    """Look up the customer acquisition cost (CAC) of a channel."""
    return map_lookup(channel, rates.cac_by_channel, rates.default_cac).cast("double")


def first_channels(transactions: DataFrame, order_by: str = "order_date") -> DataFrame:
    """Return each customer's ``first_order_at`` and ``first_channel``.

    Picks the first non-null channel by ``order_by`` (nulls last), breaking ties by channel name.
    """
    lines = customer_lines(transactions)
    channel = string_column_or_null(lines, "channel")
    order_col = col(order_by)
    sort_key = when(
        channel.isNotNull(),
        struct(order_col.isNull(), order_col, channel.alias("channel")),
    )
    aggs = {
        "first_order_at": F.min("order_date"),
        "first_channel": F.min(sort_key)["channel"],
    }
    return aggregate(lines, ["customer_id"], aggs)


def _first_cac(lines: DataFrame, rates: CostRates) -> Column:
    """Return an aggregate expression for the CAC of the channel that ``first_channels`` picks.

    A min over strings would force a sort-based aggregation, doubling the cost of all aggregates
    computed with it. A channel's CAC depends only on where its name sorts among the configured
    channels, so that rank is encoded with the order time into a single numeric sort key.
    """
    channel = string_column_or_null(lines, "channel")
    channel_names = sorted(rates.cac_by_channel)
    conditions = [
        cond for name in channel_names for cond in (channel < name, channel == name)
    ]
    channel_rank = first_match(
        ((cond, rank) for rank, cond in enumerate(conditions)), len(conditions)
    )
    scaled_time = try_multiply(
        col("order_date") - instant("2000-01-01"), lit(len(conditions) + 1)
    )
    sort_key = (
        coalesce(scaled_time, days(_MAX_DATE_SENTINEL))
        + expr("INTERVAL 1 MICROSECOND") * channel_rank
    )
    first_cac = min_by(channel_cac(channel, rates), when(channel.isNotNull(), sort_key))
    return coalesce(first_cac, lit(rates.default_cac))


def cost_aggregates(lines: DataFrame, rates: CostRates = CostRates()) -> Aggregates:
    """Return the per-customer aggregates required by the cost table."""
    amounts = {
        name: money_sum(amount) for name, amount in line_amounts(lines, rates).items()
    }
    return {
        **amounts,
        "first_order_at": F.min("order_date"),
        "cac": _first_cac(lines, rates),
    }


def _with_acquisition_cost(
    customers: DataFrame, snapshot: Column, rates: CostRates
) -> DataFrame:
    """Add ``tenure_days`` and ``cost_acquisition``, the unamortised part of ``cac``."""
    months = rates.amortisation_months
    unamortised_share = clip(
        (months - col("tenure_days") / _DAYS_PER_MONTH) / months, 0.0, 1.0
    )
    with_tenure = customers.withColumn(
        "tenure_days", elapsed_days(col("first_order_at"), snapshot)
    )
    cost = coalesce(round_money(col("cac") * unamortised_share), lit(0.0))
    return with_tenure.withColumn("cost_acquisition", cost)


def _logged_service_costs(
    contacts: DataFrame, rates: CostRates, output_col: str
) -> DataFrame:
    cases = CONTACTS.conform(contacts).where("customer_id IS NOT NULL")
    return aggregate(
        cases, ["customer_id"], {output_col: money_sum(logged_service_cost(rates))}
    )


def add_costs(
    history: CustomerHistory,
    contacts: DataFrame | None = None,
    rates: CostRates = CostRates(),
) -> CustomerHistory:
    """Add acquisition cost, total cost and margin to a history built with ``cost_aggregates``.

    A non-empty contact log replaces the service estimate for all customers. Customers found only
    in the contact log are added with their service cost and null revenue and margin.
    """
    costs = _with_acquisition_cost(history.customers, instant(history.snapshot), rates)
    if contacts is not None and not contacts.isEmpty():
        service_costs = _logged_service_costs(contacts, rates, "cost_service")
        costs = costs.drop("cost_service").join(service_costs, "customer_id", "full")
        costs = costs.fillna(0.0, list(COST_COMPONENTS))
    costs = costs.withColumn(
        "total_cost_to_serve", round_money(expr(" + ".join(COST_COMPONENTS)))
    )
    margin_cols = {
        "gross_margin": round_money(col("gross_revenue") - col("total_cost_to_serve")),
        "cts_pct_revenue": percentage("total_cost_to_serve", "gross_revenue"),
    }
    return replace(history, customers=costs.withColumns(margin_cols))


def cost_history(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    contacts: DataFrame | None = None,
    rates: CostRates = CostRates(),
) -> CustomerHistory:
    """Compute each customer's costs and margin, without a segment."""
    lines = TRANSACTIONS.conform(transactions)
    return add_costs(
        build_customer_history(lines, cost_aggregates(lines, rates), snapshot),
        contacts,
        rates,
    )


def cost_to_serve(
    transactions: DataFrame,
    rfm_scores: DataFrame,
    snapshot: DateLike | None = None,
    contacts: DataFrame | None = None,
    rates: CostRates = CostRates(),
) -> DataFrame:
    """Build the cost table: each customer's five costs, revenue, margin and RFM segment."""
    costs = cost_history(transactions, snapshot, contacts, rates).customers
    segments = rfm_scores.select("customer_id", "segment")
    return costs.join(segments, "customer_id", "left").select(*CUSTOMER_COSTS.types)


def acquisition_costs(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    rates: CostRates = CostRates(),
    channel_order: str = "order_date",
) -> DataFrame:
    """Return each customer's first channel, CAC and unamortised acquisition cost."""
    channels = first_channels(transactions, channel_order)
    with_cac = channels.withColumn("cac", channel_cac(col("first_channel"), rates))
    costs = _with_acquisition_cost(
        with_cac, resolve_snapshot(transactions, snapshot), rates
    )
    return costs.drop("first_order_at")


def return_costs_by_basis(
    transactions: DataFrame, rates: CostRates = CostRates()
) -> DataFrame:
    """Compare each customer's recorded return cost with the category and flat-rate estimates."""
    lines = customer_lines(transactions)
    aggs = {
        "cost_recorded": money_sum(recorded_return_cost(lines, rates)),
        "cost_by_category": money_sum(expected_return_cost(lines, rates)),
        "cost_flat": money_sum(flat_return_cost(lines, rates)),
    }
    return aggregate(lines, ["customer_id"], aggs)


def service_costs_by_basis(
    transactions: DataFrame, contacts: DataFrame, rates: CostRates = CostRates()
) -> DataFrame:
    """Compare logged and estimated service costs for each customer in either input."""
    lines = customer_lines(transactions)
    estimate_aggs = {"cost_estimated": money_sum(estimated_service_cost(lines, rates))}
    return (
        _logged_service_costs(contacts, rates, "cost_logged")
        .join(aggregate(lines, ["customer_id"], estimate_aggs), "customer_id", "full")
        .fillna(0.0, ["cost_logged", "cost_estimated"])
    )


def return_rates(transactions: DataFrame, rates: CostRates = CostRates()) -> DataFrame:
    """Compare observed and assumed return rates and their costs by category and channel."""
    lines = TRANSACTIONS.conform(transactions).dropna(subset=["quantity", "n_returns"])
    cost_gap = recorded_return_cost(lines, rates) - expected_return_cost(lines, rates)
    aggs = {
        "pieces_sold": F.sum("quantity"),
        "pieces_returned": F.sum("n_returns"),
        "return_rate": try_divide(F.sum("n_returns"), F.sum("quantity")),
        "assumed_rate": assumed_return_rate(lines, rates),
        "cost_gap": money_sum(cost_gap),
    }
    return aggregate(lines, ["category", "channel"], aggs)


def segment_summary(costs: DataFrame) -> DataFrame:
    """Summarise revenue, costs and margin by segment, largest margin first."""
    aggs = {
        "customers": count("*"),
        "total_revenue": rounded_sum("gross_revenue"),
        "total_cts": rounded_sum("total_cost_to_serve"),
        "total_margin": rounded_sum("gross_margin"),
        "avg_cts_per_customer": rounded_mean("total_cost_to_serve"),
        "avg_cts_pct": rounded_mean("cts_pct_revenue"),
        "avg_cost_fulfilment": rounded_mean("cost_fulfilment"),
        "avg_cost_returns": rounded_mean("cost_returns"),
        "avg_cost_service": rounded_mean("cost_service"),
        "avg_cost_discounts": rounded_mean("cost_discounts"),
    }
    return (
        aggregate(costs.where("segment IS NOT NULL"), ["segment"], aggs)
        .withColumn("margin_pct", percentage("total_margin", "total_revenue"))
        .orderBy(desc("total_margin"), "segment")
    )


def margin_bridge(costs: DataFrame) -> DataFrame:
    """Build the waterfall from gross revenue to margin, per segment and for ``all``."""
    amounts = {"gross_revenue": money_sum("gross_revenue")}
    amounts.update({name: money_sum(-col(name)) for name in COST_COMPONENTS})
    groups = explode(array(coalesce("segment", lit("no_purchases")), lit("all")))
    totals = aggregate(costs.withColumn("segment", groups), ["segment"], amounts)

    steps = [*amounts, "margin"]
    step = col("step")
    running_window = Window.partitionBy("segment").orderBy("step_no")
    return (
        totals.withColumn("margin", round_money(expr(" + ".join(amounts))))
        .unpivot("segment", steps, "step", "amount")
        .withColumn("step_no", array_position(lit(steps), step).cast("int"))
        .withColumn(
            "balance",
            round_money(
                F.sum(when(step != "margin", col("amount"))).over(running_window)
            ),
        )
        .select("segment", "step_no", "step", "amount", "balance")
    )
