"""Business rules and model settings, with the defaults shared by all operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

QUADRANTS = ("PROTECT", "INVEST", "HARVEST", "REDUCE")

# Discount thresholds: outlet at or above OUTLET_DISCOUNT, full price below FULL_PRICE_DISCOUNT.
OUTLET_DISCOUNT = 0.40
FULL_PRICE_DISCOUNT = 0.15

# Months of the spring-summer and autumn-winter selling seasons.
SEASON_MONTHS = {"SS": (2, 3, 4, 5, 6, 7), "AW": (8, 9, 10, 11, 12, 1)}

# Item return rates by category, used when the transaction log does not record returns.
RETURN_RATES = {
    "dresses": 0.38,
    "footwear": 0.32,
    "tops": 0.28,
    "bottoms": 0.25,
    "outerwear": 0.22,
    "accessories": 0.10,
}

# Multipliers on the base handling cost per returned item, by category.
RETURN_MULTIPLIERS = {
    "dresses": 1.20,
    "outerwear": 1.15,
    "footwear": 1.10,
    "tops": 1.00,
    "bottoms": 1.00,
    "accessories": 0.70,
}

# Customer acquisition cost (CAC) in euros, by first-purchase channel.
CAC_BY_CHANNEL = {
    "paid_social": 45.0,
    "paid_search": 38.0,
    "store": 25.0,
    "referral": 20.0,
    "email": 12.0,
    "organic": 8.0,
}

# Minimum list price for each price tier.
PRICE_TIERS = {"budget": 0.0, "mid": 30.0, "premium": 80.0, "luxury": 200.0}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _validate_quantiles(
    quantiles: tuple[float, ...], expected_count: int, name: str
) -> None:
    boundaries = [0, *quantiles, 1]
    _require(
        len(quantiles) == expected_count and boundaries == sorted(boundaries),
        f"{name} must be {expected_count} ascending shares between 0 and 1",
    )


@dataclass(frozen=True)
class SegmentRule:
    """Inclusive r, f and m score ranges for a segment. An omitted range matches any score."""

    name: str
    r: tuple[int, int] | None = None
    f: tuple[int, int] | None = None
    m: tuple[int, int] | None = None


@dataclass(frozen=True)
class RfmSettings:
    """Settings for RFM scoring and segmentation.

    A customer without a non-outlet purchase in the last ``window_days`` has recency 0, which by
    default gets the *best* recency score. Set ``lapsed_last`` to assign the worst score instead.
    Segment rules are evaluated in order, after the ``outlet_only`` override.
    """

    window_days: int = 90
    outlet_discount: float = OUTLET_DISCOUNT
    buckets: int = 5
    recency_weight: float = 0.35
    frequency_weight: float = 0.35
    monetary_weight: float = 0.30
    outlet_only_ratio: float = 0.80
    segments: tuple[SegmentRule, ...] = (
        SegmentRule("champions", r=(4, 5), f=(4, 5), m=(4, 5)),
        SegmentRule("loyal", r=(3, 5), f=(3, 5), m=(3, 5)),
        SegmentRule("at_risk", r=(1, 2), f=(3, 5), m=(3, 5)),
        SegmentRule("lost", r=(1, 2), f=(1, 2), m=(1, 2)),
    )
    lapsed_last: bool = False

    def __post_init__(self) -> None:
        _require(self.buckets >= 2, "buckets must be at least 2")
        _require(self.window_days > 0, "window_days must be positive")


@dataclass(frozen=True)
class LtvSettings:
    """Hyperparameters for the gradient-boosted LTV model, and quantile thresholds for LTV tiers.

    An early-stopping run holds out ``validation_share`` of the customers. It stops at
    ``max_trees``, or once the last ``patience`` trees together improve validation R2 by less than
    ``min_r2_gain``. The model is then refit on all customers with that number of trees. A
    ``validation_share`` of 0 disables early stopping and uses ``max_trees``.
    """

    max_trees: int = 400
    learning_rate: float = 0.05
    leaves: int = 31
    min_leaf_customers: int = 10
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42
    validation_share: float = 0.1
    patience: int = 10
    min_r2_gain: float = 0.002
    folds: int = 5
    outlet_discount: float = OUTLET_DISCOUNT
    tier_cuts: tuple[float, ...] = (0.40, 0.70, 0.90)

    def __post_init__(self) -> None:
        _require(0 <= self.validation_share < 1, "validation_share must lie in [0, 1)")
        _require(
            min(self.max_trees, self.patience) > 0,
            "max_trees and patience must be positive",
        )
        _require(
            self.folds == 0 or self.folds >= 2,
            "folds must be at least 2, or 0 for none",
        )
        _validate_quantiles(self.tier_cuts, 3, "tier_cuts")


@dataclass(frozen=True)
class CostRates:
    """Cost-to-serve rates, with amounts in euros."""

    fulfilment_per_line: float = 8.50
    outlet_fulfilment_saving: float = 0.30
    outlet_discount: float = OUTLET_DISCOUNT
    return_per_piece: float = 12.00
    return_multipliers: Mapping[str, float] = field(
        default_factory=RETURN_MULTIPLIERS.copy
    )
    return_rates: Mapping[str, float] = field(default_factory=RETURN_RATES.copy)
    default_return_rate: float = 0.25
    service_per_contact: float = 6.50
    contacts_per_line: float = 0.3
    drop_contact_factor: float = 2.5
    cac_by_channel: Mapping[str, float] = field(default_factory=CAC_BY_CHANNEL.copy)
    default_cac: float = 35.00
    amortisation_months: int = 12

    def __post_init__(self) -> None:
        _require(self.amortisation_months > 0, "amortisation_months must be positive")


@dataclass(frozen=True)
class ProfitSettings:
    """Quantile thresholds for profitability bands, and weights for the profit score."""

    band_cuts: tuple[float, ...] = (0.30, 0.70)
    ltv_weight: float = 0.40
    margin_weight: float = 0.40
    rfm_weight: float = 0.20

    def __post_init__(self) -> None:
        _validate_quantiles(self.band_cuts, 2, "band_cuts")


@dataclass(frozen=True)
class Boosts:
    """A quadrant's re-ranking boost factors by product type; 1 is neutral."""

    full_price: float = 1.0
    outlet: float = 1.0
    drop: float = 1.0
    high_margin: float = 1.0


# Re-ranking strategy for each quadrant.
BOOSTS = {
    "PROTECT": Boosts(full_price=1.0, outlet=1.0, drop=1.1, high_margin=1.0),
    "INVEST": Boosts(full_price=1.5, outlet=0.4, drop=1.3, high_margin=1.2),
    "HARVEST": Boosts(full_price=1.1, outlet=0.8, drop=1.0, high_margin=1.4),
    "REDUCE": Boosts(full_price=0.7, outlet=1.5, drop=0.8, high_margin=0.9),
}


@dataclass(frozen=True)
class RecommenderSettings:
    """Settings for the two recommenders, routing between them, and re-ranking.

    ``season_overfetch`` times the requested number of products are scored before season filtering,
    and ``rerank_overfetch`` times the list size are re-ranked. Flags that are constant across the
    catalog are dropped from the features, so by default the full-price filter matches nothing in a
    catalog without discounts. Set ``full_price_as_listed`` to use the listed discount instead.
    """

    algorithm: str = "als"
    factors: int = 50
    iterations: int = 30
    regularisation: float = 0.01
    seed: int = 42
    outlet_discount: float = OUTLET_DISCOUNT
    outlet_weight: float = 0.3
    price_tiers: Mapping[str, float] = field(default_factory=PRICE_TIERS.copy)
    full_price_discount: float = FULL_PRICE_DISCOUNT
    full_price_as_listed: bool = False
    min_products: int = 3
    season_overfetch: int = 3
    rerank_overfetch: int = 2
    relevance_weight: float = 0.70
    boost_weight: float = 0.30
    high_margin_pct: float = 45.0
    boosts: Mapping[str, Boosts] = field(default_factory=BOOSTS.copy)

    def __post_init__(self) -> None:
        _require(self.algorithm in ("als", "svd"), "algorithm must be 'als' or 'svd'")
        _require(
            min(self.factors, self.iterations) > 0,
            "factors and iterations must be positive",
        )
        _require(self.regularisation > 0, "regularisation must be positive")
        _require(
            set(self.boosts) == set(QUADRANTS), "boosts must cover the four quadrants"
        )


@dataclass(frozen=True)
class Campaign:
    """Text shown for a quadrant in the profit map and its campaign brief."""

    quadrant_action: str
    objective: str
    tactics: tuple[str, ...] = ()
    kpis: tuple[str, ...] = ()


Playbook = Mapping[str, Campaign]

PLAYBOOK = {
    "PROTECT": Campaign(
        "Keep them close and serve them first",
        "Hold on to the most valuable customers",
        (
            "Invite to the top loyalty level",
            "Show new drops early",
            "Send no markdown offers",
        ),
        ("Customers kept", "Customers who order again"),
    ),
    "INVEST": Campaign(
        "Lower what they cost and steer them to full price",
        "Turn high spend into margin",
        (
            "Lead with full-price products",
            "Help with sizing",
            "Answer routine questions online",
        ),
        ("Revenue at full price", "Pieces sent back", "Cost per customer"),
    ),
    "HARVEST": Campaign(
        "Keep the margin and add no cost",
        "Earn from them without new spending",
        (
            "Use automated mail only",
            "Suggest high-margin products",
            "Nudge after 90 quiet days",
        ),
        ("Margin per customer",),
    ),
    "REDUCE": Campaign(
        "Stop spending on them and offer clearance",
        "Recover what is left and stop the losses",
        (
            "Mail clearance sales only",
            "Leave out of advertising audiences",
            "Make one last offer",
        ),
        ("Clearance revenue", "Advertising saved"),
    ),
}


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a full pipeline run.

    ``seasons`` is the calendar used to label orders; if two seasons list the same month, the later
    entry takes precedence. ``customer_id_type`` is the customer ID type in CSV files.
    ``multiline_csv`` overrides multiline CSV parsing by table name, such as ``transactions``.
    """

    rfm: RfmSettings = field(default_factory=RfmSettings)
    ltv: LtvSettings = field(default_factory=LtvSettings)
    costs: CostRates = field(default_factory=CostRates)
    profit: ProfitSettings = field(default_factory=ProfitSettings)
    recommender: RecommenderSettings = field(default_factory=RecommenderSettings)
    playbook: Playbook = field(default_factory=PLAYBOOK.copy)
    seasons: Mapping[str, tuple[int, ...]] = field(default_factory=SEASON_MONTHS.copy)
    customer_id_type: str = "bigint"
    multiline_csv: Mapping[str, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        months = {
            month for season_months in self.seasons.values() for month in season_months
        }
        _require(months <= set(range(1, 13)), "seasons must list months from 1 to 12")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed YAML or JSON. Omitted keys keep their defaults."""
        return _parse_config(cls, config)


def _parse_config(type_: Any, value: Any) -> Any:
    """Recursively convert nested dicts and lists to ``type_``, rejecting unknown settings."""
    if is_dataclass(type_):
        hints = get_type_hints(type_)
        unknown_keys = sorted(set(value) - set(hints))
        _require(
            not unknown_keys,
            f"{type_.__name__} has no setting {', '.join(unknown_keys)}",
        )
        return type_(
            **{name: _parse_config(hints[name], item) for name, item in value.items()}
        )
    if get_origin(type_) is Mapping:
        return {
            name: _parse_config(get_args(type_)[1], item)
            for name, item in value.items()
        }
    if get_origin(type_) is tuple:
        return tuple(_parse_config(get_args(type_)[0], item) for item in value)
    return tuple(value) if isinstance(value, list) else value
