"""Schemas for the library's input and output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

_ID_COLUMNS = ("customer_id", "product_id")
_FLOATING_TYPES = ("float", "double")
_INTEGER_TYPES = ("int", "bigint")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, required columns and column aliases.

    A ``multiline`` table contains free text, so its CSV records may span multiple lines.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def requiring(self, *columns: str) -> TableSchema:
        """Return a copy of the schema that requires exactly the given columns."""
        return replace(self, required=columns)

    def with_customer_ids(self, dtype: str) -> TableSchema:
        """Return a copy of the schema with the given ``customer_id`` type, such as ``string``."""
        return replace(self, types={**self.types, "customer_id": dtype})

    def check(self, columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any required column is missing."""
        present = set(columns)
        missing = [name for name in self.required if name not in present]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )

    def renamed(self, df: DataFrame) -> DataFrame:
        """Rename aliased columns to their canonical names."""
        for alias, name in self.aliases.items():
            if alias in df.columns and name not in df.columns:
                df = df.withColumnRenamed(alias, name)
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast known columns to match the schema, replacing NaN and infinity with null.

        ID columns keep their type, and an empty customer ID becomes null (a guest). Unknown columns
        pass through. Missing optional columns are not added, because operators choose their
        formulas based on which columns are present.
        """
        df = self.renamed(df)
        self.check(df.columns)
        return df.selectExpr(
            *(self._conformed(name, dtype) for name, dtype in df.dtypes)
        )

    def _conformed(self, name: str, source_type: str) -> str:
        if (name, source_type) == ("customer_id", "string"):
            return f"nullif({name}, '') AS {name}"
        if name not in self.types or name in _ID_COLUMNS:
            return "`" + name.replace("`", "``") + "`"
        target_type = self.types[name]
        if (
            target_type in _INTEGER_TYPES
            and source_type in _INTEGER_TYPES + _FLOATING_TYPES
        ):
            target_type = source_type
        expr = f"CAST({name} AS {target_type})"
        if source_type in _FLOATING_TYPES or target_type in _FLOATING_TYPES:
            expr = f"IF(abs(double({name})) < double('inf'), {expr}, NULL)"
        return f"{expr} AS {name}"


TRANSACTIONS = TableSchema(
    "transactions",
    {
        "line_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp_ntz",
        "product_id": "string",
        "revenue": "double",
        "discount_rate": "double",
        "quantity": "int",
        "n_returns": "int",
        "category": "string",
        "season": "string",
        "channel": "string",
        "is_drop": "boolean",
        "is_outlet": "boolean",
        "loaded_at": "timestamp_ntz",
    },
    required=("customer_id", "order_date", "revenue"),
    aliases={"returns": "n_returns"},
)

CATALOG = TableSchema(
    "catalog",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "season": "string",
        "price": "double",
        "discount_rate": "double",
        "is_drop": "boolean",
        "is_outlet": "boolean",
        "margin_pct": "double",
    },
    required=("product_id", "price"),
    aliases={"name": "product_name"},
    multiline=True,
)

LABELS = TableSchema(
    "labels",
    {"customer_id": "bigint", "forward_revenue_12m": "double"},
    required=("customer_id", "forward_revenue_12m"),
)

CONTACTS = TableSchema(
    "service contacts",
    {
        "customer_id": "bigint",
        "n_contacts": "int",
        "contacted_at": "timestamp_ntz",
        "topic": "string",
    },
    required=("customer_id", "n_contacts"),
    multiline=True,
)

CANDIDATES = TableSchema(
    "candidates",
    {
        "customer_id": "bigint",
        "product_id": "string",
        "score": "double",
        "placement": "string",
    },
    required=("customer_id", "product_id", "score"),
)

REQUESTS = TableSchema(
    "requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "customer_id": "bigint",
        "asked_quadrant": "string",
        "list_size": "int",
        "season_filter": "array<string>",
    },
    required=("request_id", "customer_id"),
)

COHORT = TableSchema("cohort", {"customer_id": "bigint"}, required=("customer_id",))

RFM_SCORES = TableSchema(
    "RFM scores",
    {
        "customer_id": "bigint",
        "recency_days": "int",
        "frequency": "bigint",
        "monetary": "double",
        "total_orders": "bigint",
        "outlet_orders": "bigint",
        "outlet_ratio": "double",
        "r": "int",
        "f": "int",
        "m": "int",
        "rfm_score": "double",
        "segment": "string",
    },
    required=("customer_id", "r", "f", "m", "rfm_score", "segment"),
    aliases={"R": "r", "F": "f", "M": "m"},
)

LTV_PREDICTIONS = TableSchema(
    "lifetime values",
    {
        "customer_id": "bigint",
        "predicted_ltv_12m": "double",
        "ltv_tier": "string",
        "segment": "string",
    },
    required=("customer_id", "predicted_ltv_12m", "ltv_tier"),
)

CUSTOMER_COSTS = TableSchema(
    "customer costs",
    {
        "customer_id": "bigint",
        "cost_fulfilment": "double",
        "cost_returns": "double",
        "cost_service": "double",
        "cost_acquisition": "double",
        "cost_discounts": "double",
        "total_cost_to_serve": "double",
        "gross_revenue": "double",
        "segment": "string",
        "gross_margin": "double",
        "cts_pct_revenue": "double",
    },
    required=(
        "customer_id",
        "gross_revenue",
        "gross_margin",
        "total_cost_to_serve",
        "cts_pct_revenue",
    ),
)

PROFIT_MAP = TableSchema(
    "profit map",
    {
        "customer_id": "bigint",
        "rfm_score": "double",
        "segment": "string",
        "r": "int",
        "f": "int",
        "m": "int",
        "predicted_ltv_12m": "double",
        "ltv_tier": "string",
        "gross_revenue": "double",
        "gross_margin": "double",
        "total_cost_to_serve": "double",
        "cts_pct_revenue": "double",
        "profitability_band": "string",
        "quadrant": "string",
        "quadrant_action": "string",
        "profit_score": "double",
    },
    required=("customer_id", "segment", "quadrant", "profit_score"),
    multiline=True,
)

RECOMMENDATIONS = TableSchema(
    "recommendations",
    {
        "customer_id": "bigint",
        "rank": "int",
        "product_id": "string",
        "score": "double",
        "reranked_score": "double",
        "source": "string",
        "quadrant": "string",
    },
    required=("customer_id", "rank", "product_id"),
)
