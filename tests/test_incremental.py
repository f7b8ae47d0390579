from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from hemline.plans import incremental
from hemline.queries import recommendations_sql, segments_sql
from hemline.sources import storage
from hemline.sources.batch_store import BatchStore
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key, create_dataframe


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path))


@pytest.fixture
def halves(awkward):
    """Split the transactions into two batches so that most orders span both."""
    return [awkward.transactions.where(col("line_id") % 2 == n) for n in range(2)]


def test_rfm_refresh_recovers_from_failure_and_is_idempotent(
    store, halves, awkward_dir, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("power cut")

    assert incremental.refresh_rfm(store, "first", halves[0])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "publish_text", raise_os_error)
        incremental.refresh_rfm(store, "second", halves[1])
    assert incremental.refresh_rfm(store, "second", halves[1])
    assert not incremental.refresh_rfm(store, "first", halves[0])
    assert_same_rows(
        store.read("rfm_scores"), run_sql(segments_sql.RFM_SCORES, awkward_dir)
    )


def test_upserted_interactions_match_full_recompute(store, halves, awkward_dir):
    batches = [
        ("a", halves[0]),
        ("quiet", halves[0].limit(0)),
        ("b", halves[1]),
        ("b", halves[1]),
    ]
    applied = [
        incremental.upsert_interactions(store, batch_id, batch_df)
        for batch_id, batch_df in batches
    ]
    assert applied == [True, True, True, False]
    assert_same_rows(
        store.read("interactions").drop("last_loaded_at"),
        run_sql(recommendations_sql.INTERACTIONS, awkward_dir),
    )


def test_master_upsert_records_new_and_reclassified_customers(spark, store):
    def create_master_df(*rows):
        schema = "customer_id, segment string, quadrant string, profit_score double"
        return create_dataframe(spark, schema, rows)

    june = create_master_df(
        *[(customer, "loyal", "PROTECT", 50.0) for customer in (1, 2, 3, 4)]
    )
    july = create_master_df(
        (1, "loyal", "PROTECT", 60.0),
        (2, "lost", "PROTECT", 40.0),
        (3, "loyal", "INVEST", 30.0),
        (5, "loyal", "PROTECT", 20.0),
    )
    for batch_id, batch_df in [("june", june), ("july", july), ("july", july)]:
        incremental.upsert_master(store, batch_id, batch_df)
    master_df = store.read("customer_master")
    assert collect_by_key(master_df, "customer_id", "profit_score") == {
        1: 60,
        2: 40,
        3: 30,
        4: 50,
        5: 20,
    }
    assert collect_by_key(
        store.read("changes"), "customer_id", "change_type", "previous_segment"
    ) == {
        2: ("moved", "loyal"),
        3: ("moved", "loyal"),
        5: ("new", None),
    }
    assert store.read_unmerged("customer_master").count() == 5
