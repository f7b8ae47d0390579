"""Profit map: classify customers into quadrants by predicted lifetime value and current margin.

===================  ==========================  =====================
lifetime value       low or negative margin      medium or high margin
===================  ==========================  =====================
gold or platinum     INVEST                      PROTECT
bronze or silver     REDUCE                      HARVEST
===================  ==========================  =====================
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from hemline.concurrency import run_concurrently
from hemline.functions.columns import first_match, grand_total, map_lookup
from hemline.functions.numbers import (
    clip,
    round_half_even,
    min_max_scale,
    percentage,
    rounded_mean,
    rounded_sum,
)
from hemline.operators import ltv
from hemline.operators.history import aggregate
from hemline.operators.quantiles import approximate_cut_points, exact_cut_points
from hemline.operators.ranking import top_n_per_group
from hemline.schemas import CUSTOMER_COSTS, LTV_PREDICTIONS, PROFIT_MAP, RFM_SCORES
from hemline.settings import PLAYBOOK, QUADRANTS, Playbook, ProfitSettings, Settings
from hemline.sources.storage import materialise


def assign_margin_band(margin: Column, cut_points: Sequence[float | None]) -> Column:
    """Bin a margin as ``negative``, ``low``, ``medium`` or ``high``. Lower bounds are inclusive."""
    medium_threshold, high_threshold = cut_points
    cases = [(margin < 0, "negative"), (margin >= high_threshold, "high")]
    return first_match([*cases, (margin >= medium_threshold, "medium")], "low")


def with_bands(
    customers: DataFrame,
    margin: Column | str = "gross_margin",
    settings: ProfitSettings = ProfitSettings(),
    n_customers: int | None = None,
) -> DataFrame:
    """Add ``profitability_band``, based on exact percentiles of the non-negative margins."""
    margin = col(margin) if isinstance(margin, str) else margin
    non_negative = customers.select(margin.alias("margin")).where("margin >= 0")
    cut_points = exact_cut_points(
        non_negative, "margin", settings.band_cuts, "upper", n_customers
    )
    return customers.withColumn(
        "profitability_band", assign_margin_band(margin, cut_points)
    )


def with_quadrant(customers: DataFrame) -> DataFrame:
    """Add ``quadrant``. A null ``ltv_tier`` becomes bronze; unknown tiers or bands get REDUCE."""
    tier = col("ltv_tier")
    margin_band = col("profitability_band")
    is_high_ltv = tier.isin("gold", "platinum")
    is_profitable = margin_band.isin("medium", "high")
    quadrant = (
        when(is_high_ltv & is_profitable, "PROTECT")
        .when(is_high_ltv & margin_band.isin("negative", "low"), "INVEST")
        .when(tier.isin("bronze", "silver") & is_profitable, "HARVEST")
        .otherwise("REDUCE")
    )
    return customers.fillna({"ltv_tier": "bronze"}).withColumn("quadrant", quadrant)


def profit_score(
    customers: DataFrame, settings: ProfitSettings = ProfitSettings()
) -> Column:
    """Return a 0-100 weighted sum of LTV, margin and RFM, min-max scaled over ``customers``."""
    zero = lit(0.0)
    terms = [
        (coalesce("predicted_ltv_12m", zero), settings.ltv_weight),
        (coalesce("gross_margin", zero), settings.margin_weight),
        (col("rfm_score"), settings.rfm_weight),
    ]
    ranges = customers.agg(
        *(array(F.min(value), F.max(value)) for value, _ in terms)
    ).first()
    score = sum(
        min_max_scale(value, lit(low or 0.0), lit(high or 0.0)) * (100 * weight)
        for (value, weight), (low, high) in zip(terms, ranges)
    )
    return round_half_even(clip(score, 0.0, 100.0), 1, guard_digits=10)


def build_profit_map(
    customers: DataFrame,
    playbook: Playbook = PLAYBOOK,
    settings: ProfitSettings = ProfitSettings(),
    n_customers: int | None = None,
) -> DataFrame:
    """Build the profit map from a customer table with RFM, LTV and cost columns.

    Customers without an LTV are treated as bronze, and those without costs as having zero margin.
    """
    available_cols = [name for name in PROFIT_MAP.types if name in customers.columns]
    materialised = materialise(customers.select(*available_cols), "customers")
    margin = coalesce("gross_margin", lit(0.0))
    banded, score = run_concurrently(
        materialised.sparkSession,
        [
            partial(with_bands, materialised, margin, settings, n_customers),
            partial(profit_score, materialised, settings),
        ],
    )
    actions = {name: campaign.quadrant_action for name, campaign in playbook.items()}
    action = map_lookup(col("quadrant"), actions).cast("string")
    scored = with_quadrant(banded).withColumns(
        {"quadrant_action": action, "profit_score": score}
    )
    return scored.select(*PROFIT_MAP.types)


def profit_map(
    rfm_scores: DataFrame,
    ltv_predictions: DataFrame,
    costs: DataFrame,
    playbook: Playbook = PLAYBOOK,
    settings: ProfitSettings = ProfitSettings(),
) -> DataFrame:
    """Left-join LTV and costs to ``rfm_scores`` and build the profit map, highest score first."""
    customers = RFM_SCORES.conform(rfm_scores).select(*RFM_SCORES.required)
    for schema, table in ((LTV_PREDICTIONS, ltv_predictions), (CUSTOMER_COSTS, costs)):
        conformed = schema.conform(table).select(*schema.required)
        customers = customers.join(conformed, "customer_id", "left")
    return build_profit_map(customers, playbook, settings).orderBy(
        *profit_score_order()
    )


def approximate_quadrants(
    margins: DataFrame, ltv_predictions: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Assign tiers, bands and quadrants by approximate percentiles, and include the cut points.

    ``margins`` supplies the customers and ``gross_margin``; ``ltv_predictions`` supplies
    ``predicted_ltv_12m``.
    """

    def estimate_cuts(
        df: DataFrame, column: str, prefix: str, probs: Sequence[float]
    ) -> dict:
        cuts = df.agg(approximate_cut_points(column, probs)).first()[0] or [None] * len(
            probs
        )
        return {f"{prefix}_p{prob * 100:.0f}": cut for prob, cut in zip(probs, cuts)}

    margins = margins.select("customer_id", "gross_margin")
    non_negative = margins.where("gross_margin >= 0")
    tier_cuts = estimate_cuts(
        ltv_predictions, "predicted_ltv_12m", "ltv", settings.ltv.tier_cuts
    )
    band_cuts = estimate_cuts(
        non_negative, "gross_margin", "margin", settings.profit.band_cuts
    )
    cut_cols = {
        name: lit(cut).cast("double") for name, cut in (tier_cuts | band_cuts).items()
    }
    customers = (
        ltv_predictions.select("customer_id", "predicted_ltv_12m")
        .join(margins, "customer_id", "right")
        .withColumn(
            "ltv_tier",
            ltv.assign_tier(col("predicted_ltv_12m"), list(tier_cuts.values())),
        )
        .withColumn(
            "profitability_band",
            assign_margin_band(col("gross_margin"), list(band_cuts.values())),
        )
    )
    return with_quadrant(customers).withColumns(cut_cols)


def profit_score_order() -> list[Column]:
    """Return the customer sort order: profit score descending, then customer ID ascending."""
    return [desc("profit_score"), asc("customer_id")]


def top_targets(
    customer_map: DataFrame, quadrant: str = "INVEST", n: int = 100
) -> DataFrame:
    """Return the top ``n`` customers in a quadrant by profit score, with their ``rank``."""
    quadrant_customers = customer_map.where(col("quadrant") == quadrant)
    return top_n_per_group(quadrant_customers, ["quadrant"], profit_score_order(), n)


def _pct_of_base() -> Column:
    return percentage("customers", grand_total("customers"))


def quadrant_summary(customer_map: DataFrame) -> DataFrame:
    """Summarise size, LTV, margin, cost and action per non-empty quadrant, highest LTV first."""
    metrics = {
        "avg_predicted_ltv": rounded_mean("predicted_ltv_12m"),
        "avg_gross_margin": rounded_mean("gross_margin"),
        "total_gross_margin": rounded_sum("gross_margin"),
        "avg_profit_score": rounded_mean("profit_score"),
        "avg_cts": rounded_mean("total_cost_to_serve"),
    }
    keys = ["quadrant", col("quadrant_action").alias("action")]
    return (
        aggregate(customer_map, keys, {"customers": count("*"), **metrics})
        .select(
            "quadrant",
            "customers",
            _pct_of_base().alias("pct_of_base"),
            *metrics,
            "action",
        )
        .orderBy(desc("avg_predicted_ltv"), "quadrant")
    )


def quadrant_distribution(customer_map: DataFrame) -> DataFrame:
    """The number and percentage of customers in each of the four quadrants, empty ones too."""
    counts = {name: count_if(col("quadrant") == name) for name in QUADRANTS}
    return (
        aggregate(customer_map, [], {"base": count("*"), **counts})
        .unpivot("base", list(QUADRANTS), "quadrant", "customers")
        .select(
            "quadrant",
            "customers",
            percentage("customers", "base").alias("pct_of_base"),
        )
    )


def segment_crosstab(customer_map: DataFrame) -> DataFrame:
    """Return the customer count, mean score and total margin per observed segment-quadrant pair."""
    metrics = {
        "customers": count("*"),
        "avg_profit_score": rounded_mean("profit_score"),
        "total_margin": rounded_sum("gross_margin"),
    }
    return aggregate(customer_map, ["segment", "quadrant"], metrics).orderBy(
        "segment", "quadrant"
    )
