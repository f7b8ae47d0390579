"""End-to-end jobs that save a targeting bundle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemline.concurrency import run_concurrently
from hemline.operators.recommend.hybrid import HybridRecommender
from hemline.plans.report import report
from hemline.plans.targeting import TargetingBundle, describe_outputs, run_targeting
from hemline.queries.profit import map_by_labels
from hemline.settings import Settings
from hemline.sources.storage import scratch_path
from hemline.sources.tables import Tables


def targeting_job_with_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the targeting job, save the bundle and return the customer master.

    Uses observed labels and the contact log, and skips recommendations.
    """
    tables = Tables(spark, data_dir)
    bundle = run_targeting(
        tables.transactions,
        labels=tables.labels,
        contacts=tables.contacts,
        list_size=0,
        settings=Settings(playbook=tables.playbook),
    )
    report(spark, bundle.save(output or scratch_path(spark, "bundle")), bundle.metadata)
    return bundle.customer_master


def targeting_bundle_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the targeting bundle as CSV, then read it back and summarise each output.

    The bundle contains the customer master, segment report, campaign briefs and recommendations.
    """
    tables = Tables(spark, data_dir)
    fit_recommender = partial(
        HybridRecommender.fit, tables.transactions, tables.catalog
    )
    customer_master, recommender = run_concurrently(
        spark,
        [
            partial(map_by_labels, tables, tables.playbook),
            partial(fit_recommender, scores=tables.candidates),
        ],
    )
    recommendations = recommender.for_cohort(customer_master, rerank_content=True)
    bundle = TargetingBundle.from_master(
        customer_master, recommendations, playbook=tables.playbook
    )
    return describe_outputs(spark, bundle.save(output or scratch_path(spark, "bundle")))
