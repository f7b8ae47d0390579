from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from hemline.queries import segments_sql
from hemline.streaming import costs, ingest, lapses, requests, revenue, rfm
from hemline.streaming.runtime import read_file_stream
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key, create_dataframe


class StreamingJobRunner:
    """Test harness that restarts a streaming job for each batch of input."""

    def __init__(self, spark, folder: Path, start) -> None:
        self.spark, self.start = spark, start
        self.folder = str(folder / "job")
        self.inbox = str(folder / "inbox")

    def deliver(self, *dfs) -> None:
        """Append one DataFrame to each source and run the job until all input is processed."""
        streams = []
        for index, df in enumerate(dfs):
            df.coalesce(1).write.parquet(f"{self.inbox}/{index}", mode="append")
            streams.append(
                read_file_stream(self.spark, f"{self.inbox}/{index}", df.schema)
            )
        self.start(*streams, folder=self.folder).awaitTermination()

    def crash(self) -> None:
        """Simulate a crash between the last batch's write and checkpoint commit to force a replay."""
        commits_dir = Path(self.folder, "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"))
        for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
            commit_file.unlink()


@pytest.fixture
def job_of(spark, tmp_path):
    return partial(StreamingJobRunner, spark, tmp_path)


def test_ingest_deduplicates_lines(spark, job_of):
    def create_transactions(*line_ids):
        rows = [(line_id, None, None, 5.0) for line_id in line_ids]
        return create_dataframe(
            spark, "line_id, customer_id, order_date, revenue", rows
        )

    original_conf = dict(spark.conf.getAll)
    job = job_of(ingest.start_ingest)
    job.deliver(create_transactions(1, 2, 2))
    job.crash()
    job.deliver(create_transactions(1, 3))
    ingested_df = ingest.read_lines(spark, job.folder)
    assert collect_by_key(ingested_df, "line_id", "net_revenue") == {
        1: 5.0,
        2: 5.0,
        3: 5.0,
    }
    assert spark.conf.getAll == original_conf


def test_late_data_updates_daily_revenue(spark, job_of):
    schema = "customer_id, order_date, revenue, discount_rate"
    job = job_of(revenue.start_daily_revenue)
    job.deliver(
        create_dataframe(
            spark, schema, [(1, "2020-01-01 23:59", 10, 0.5), (1, "2025-01-01", 7, 0)]
        )
    )
    job.crash()
    job.deliver(
        create_dataframe(
            spark, schema, [(None, "2020-01-01", 30, None), (1, None, 99, 0)]
        )
    )
    assert sorted(revenue.read_daily_revenue(spark, job.folder).collect()) == [
        (date(2020, 1, 1), None, 2, 40.0, 5.0, 10.0, 0.0),
        (date(2025, 1, 1), None, 1, 7.0, 0.0, 0.0, 0.0),
    ]


def test_streaming_rfm_measures_match_batch_results(
    spark, job_of, awkward, awkward_dir
):
    job = job_of(rfm.start_rfm_measures)
    job.deliver(awkward.transactions.where(col("line_id") % 2 == 0))
    job.crash()
    job.deliver(awkward.transactions.where(col("line_id") % 2 == 1))
    expected = run_sql(segments_sql.RFM_MEASURES, awkward_dir)
    assert_same_rows(rfm.read_rfm_measures(spark, job.folder), expected)


def test_service_cost_is_estimated_until_first_case_arrives(spark, job_of):
    job = job_of(costs.start_cost_accrual)

    def run_cost_accrual(purchases, service_cases):
        job.deliver(
            create_dataframe(spark, "customer_id, order_date, revenue", purchases),
            create_dataframe(spark, "customer_id, n_contacts int", service_cases),
        )
        costs_df = costs.read_accrued_costs(spark, job.folder)
        return collect_by_key(
            costs_df, "customer_id", "cost_service", "accrued_cost", "gross_revenue"
        )

    assert run_cost_accrual([(1, None, 50.0)], []) == {1: (1.95, 13.45, 50.0)}
    assert run_cost_accrual([], [(2, 2)]) == {
        1: (0.0, 11.5, 50.0),
        2: (13.0, 13.0, None),
    }
    assert run_cost_accrual([(2, None, None)], [])[2] == (13.0, 24.5, 0.0)


def test_lapse_alerts_trigger_and_are_corrected_by_late_data(spark, job_of):
    job = job_of(lapses.start_lapse_alerts)
    start = datetime(2024, 1, 1, 12)

    def run_lapse_alerts(*purchases):
        """Process (customer, day) purchases; return (customer, last order day, reactivation day) alerts."""
        rows = [
            (customer, start + timedelta(days=day), 1.0) for customer, day in purchases
        ]
        job.deliver(
            create_dataframe(spark, "customer_id string, order_date, revenue", rows)
        )
        return {
            (
                customer,
                (last_order_at - start).days,
                reactivated_at and (reactivated_at - start).days,
            )
            for customer, last_order_at, _, reactivated_at in lapses.read_lapse_alerts(
                spark, job.folder
            ).collect()
        }

    assert run_lapse_alerts(("ana", 0), ("bo", 0), ("cy", 0), (None, 89)) == set()
    assert run_lapse_alerts((None, 90)) == {
        ("ana", 0, None),
        ("bo", 0, None),
        ("cy", 0, None),
    }
    job.crash()
    assert run_lapse_alerts(("ana", 90), ("bo", 5), ("cy", 120)) == {
        ("bo", 5, None),
        ("cy", 0, 120),
    }
    assert run_lapse_alerts(("cy", 60), ("ana", -91)) == {
        ("bo", 5, None),
        ("ana", -91, 0),
    }
