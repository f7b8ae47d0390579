from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from hemline.operators.recommend import collaborative
from hemline.operators.recommend.collaborative import PrecomputedScorer
from hemline.operators.recommend.content import ContentBasedModel
from hemline.operators.recommend.interactions import build_interactions
from hemline.settings import RecommenderSettings
from tests.compare import assert_same_rows
from tests.frames import collect_by_key, create_dataframe, collect_ranked_lists

SCORES_SCHEMA = "customer_id string, product_id, score double"


@pytest.fixture(scope="module")
def catalog(spark):
    return create_dataframe(
        spark,
        "product_id, name string, category, season, price double, discount_rate, margin_pct double",
        [
            ("tee", "Tee", "tops", "SS", 20.0, 0.0, 30.0),
            ("vest", "Vest", "tops", "SS", 25.0, 0.0, 45.0),
            ("sale", "Sale tee", "tops", "SS", 15.0, 0.4, 10.0),
            ("knit", "Knit", "tops", "AW", 90.0, 0.0, 50.0),
            ("coat", "Coat", "outerwear", "AW", 300.0, 0.5, 20.0),
            ("boot", "Boot", "footwear", "AW", 150.0, 0.15, 20.0),
        ],
    )


@pytest.fixture(scope="module")
def log(spark):
    rows = [("new", "tee", 20.0, 3)]
    rows += [("regular", product, 100.0, 1) for product in ("knit", "coat", "boot")]
    return create_dataframe(
        spark, "customer_id string, product_id, revenue, quantity", rows
    )


@pytest.fixture(scope="module")
def taste(log, catalog):
    return ContentBasedModel.fit(log, catalog)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["vest", "sale", "knit"]),
        ({"seasons": ["AW"]}, ["knit", "boot", "coat"]),
        ({"seasons": ["monsoon"]}, ["vest", "sale", "knit"]),
        ({"full_price_only": True}, ["vest", "knit"]),
    ],
)
def test_content_model_applies_filters_before_top_k(taste, filters, expected):
    assert collect_ranked_lists(taste.recommend(size=3, **filters))["new"] == expected


def test_cohort_recommendations_can_include_purchased_products(spark, taste):
    cohort_df = create_dataframe(spark, "customer_id string", [("new",), ("stranger",)])
    recommendations_df = taste.including_bought().recommend(cohort_df, size=3)
    assert collect_by_key(recommendations_df, "product_id", "rank", "score") == {
        "tee": (1, 1.0),
        "vest": (2, 1.0),
        "sale": (3, round(3 / math.sqrt(4 * 3), 9)),
    }


def test_high_category_cardinality_does_not_change_profiles(spark, log, catalog, taste):
    extra_products_df = spark.range(300).selectExpr(
        "string(id) product_id", "string(id) category", "9d price"
    )
    wide_model = ContentBasedModel.fit(
        log, catalog.unionByName(extra_products_df, allowMissingColumns=True)
    )
    assert_same_rows(wide_model.profiles(), taste.profiles())
    assert_same_rows(wide_model.recommend(size=1), taste.recommend(size=1))


def test_catalog_without_discount_column_has_no_full_price_feature(log, catalog):
    def recommend_full_price(**settings):
        minimal_catalog_df = catalog.select("product_id", "price")
        model = ContentBasedModel.fit(
            log, minimal_catalog_df, RecommenderSettings(**settings)
        )
        return collect_ranked_lists(model.recommend(size=1, full_price_only=True))

    assert recommend_full_price() == {}
    assert recommend_full_price(full_price_as_listed=True) == {
        "new": ["sale"],
        "regular": ["sale"],
    }


def test_quantity_affects_taste_weight_only_with_discount_column(log):
    def get_taste_weight(df):
        return collect_by_key(build_interactions(df), "product_id", "taste_weight")[
            "tee"
        ]

    assert get_taste_weight(log) == pytest.approx(math.log1p(20))
    outlet_df = log.withColumn("discount_rate", lit(0.4))
    assert get_taste_weight(outlet_df) == pytest.approx(0.3 * math.log1p(60))


def test_season_filter_applies_after_overfetch(spark, catalog):
    ranked_products = ["knit", "coat", "tee", "boot", "vest", "sale"]
    scores_df = create_dataframe(
        spark,
        SCORES_SCHEMA,
        [("c", product, -i) for i, product in enumerate(ranked_products)],
    )
    low_overfetch_settings = RecommenderSettings(season_overfetch=2)

    def get_recommendations(**options):
        scorer = PrecomputedScorer(scores_df)
        return collect_ranked_lists(
            collaborative.recommend(scorer, scores_df, 2, ["SS"], **options)
        )

    assert get_recommendations(catalog=catalog) == {"c": ["tee", "vest"]}
    assert get_recommendations(catalog=catalog, settings=low_overfetch_settings) == {
        "c": ["tee"]
    }
    assert get_recommendations() == {"c": ["knit", "coat"]}


def test_scores_are_filtered_to_requested_customers_before_ranking(spark):
    scores_df = spark.range(1000).selectExpr(
        "id % 100 customer_id", "id product_id", "id / 7 score"
    )
    recommendations_df = collaborative.recommend(
        PrecomputedScorer(scores_df), create_dataframe(spark, "customer_id", [(7,)]), 2
    )
    assert collect_ranked_lists(recommendations_df) == {7: [907, 807]}
    plan = recommendations_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Window") < plan.index("Join LeftSemi") < plan.index("Range")
