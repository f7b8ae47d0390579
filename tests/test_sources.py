from __future__ import annotations
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hemline.concurrency import run_concurrently
from hemline.plans.ingest import run_ingest_job
from hemline.schemas import TRANSACTIONS
from hemline.settings import Settings
from hemline.sources import batch_store, storage
from hemline.sources.batch_store import BatchStore, Replace, Upsert
from hemline.sources.exports import read_export_lines
from hemline.sources.tables import read_table
from tests.frames import collect_by_key, create_dataframe


@pytest.fixture
def small_splits(spark):
    """Return a session that splits files longer than a few lines into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    return session


def write_purchase_log(path, last_category: str) -> str:
    records = [f'{n},2024-01-01,"a, ""b""",1' for n in range(99)]
    last_customer_record = f"99,2024-01-01,{last_category},1"
    path.write_text(
        "\n".join(
            ["customer_id,order_date,category,revenue", last_customer_record, *records]
        )
    )
    return str(path)


def test_multiline_csv_record_fails_unless_multiline_is_enabled(spark, tmp_path):
    path = write_purchase_log(tmp_path / "log.csv", '"two\n2"')
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        read_table(spark, path, TRANSACTIONS).select("customer_id").collect()
    transactions_df = read_table(
        spark, path, TRANSACTIONS, Settings(multiline_csv={"transactions": True})
    )
    assert collect_by_key(transactions_df, "customer_id", "category")[99] == "two\n2"


def test_export_lines_are_numbered_across_splits(small_splits, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(str(n) if n % 9 else "" for n in range(1, 500))
    )
    lines = collect_by_key(
        read_export_lines(small_splits, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == {n: str(n) if n % 9 else "" for n in range(1, 500)}


def test_ingest_job_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic exports that are intentionally malformed.
    exports = {
        "north": "revenue,customer_id,order_date\n5,1,2024-01-01\n5,1,2024-13-01\n",
        "south": "customer_id,order_date\n1,2024-01-01\n",
    }
    for shop, csv_text in exports.items():
        (tmp_path / "in" / shop).mkdir(parents=True)
        (tmp_path / "in" / shop / "day.csv").write_text(csv_text)
    report = run_ingest_job(
        spark, *(str(tmp_path / name) for name in ("in", "good", "bad"))
    )
    assert report.facts == {"accepted": 1, "bad_header": 1, "bad_value": 1}
    assert spark.read.parquet(report.paths["transactions"]).first().revenue == 5.0
    quarantine_df = spark.read.parquet(report.paths["quarantine"])
    assert collect_by_key(quarantine_df, "reason", "line_no") == {
        "bad_value": 3,
        "bad_header": 2,
    }


def test_materialise_writes_to_checkpoint_folder(spark):
    materialised_df = storage.materialise(spark.range(3))
    assert all(
        spark.conf.get(storage.CHECKPOINT_SETTING) in path
        for path in materialised_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def write_scratch_file() -> str:
        return storage.materialise(spark.range(1)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with storage.scratch_scope(spark):
        (scoped_path,) = run_concurrently(spark, [write_scratch_file])
        assert storage.exists(spark, scoped_path)
    assert storage.exists(spark, unscoped_path) and not storage.exists(
        spark, scoped_path
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def create_stock_upsert(spark, *rows) -> Upsert:
    return Upsert(create_dataframe(spark, "shop string, pieces int", rows), ["shop"])


def test_upsert_is_idempotent_and_keeps_latest_row_per_key(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    assert store.read("stock") is None
    store.commit(
        "monday", stock=create_stock_upsert(spark, ("a", 1), ("b", 1), (None, 1))
    )
    store.commit(
        "tuesday", stock=create_stock_upsert(spark, ("b", 2), ("c", 2), (None, 2))
    )
    store.commit("monday", stock=create_stock_upsert(spark, ("a", 99)))
    assert collect_by_key(store.read("stock"), "shop", "pieces") == {
        "a": 1,
        "b": 2,
        "c": 2,
        None: 2,
    }
    keys_df = create_dataframe(spark, "shop string", [("b",), (None,)])
    assert collect_by_key(store.read("stock", keys_df), "shop", "pieces") == {
        "b": 2,
        None: 2,
    }
    with pytest.raises(ValueError, match="batch name"):
        store.has("*")


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    store.commit(0, stock=create_stock_upsert(spark, ("a", 1)))
    failing_write = Replace(
        spark.range(1).selectExpr("CAST(raise_error('power cut') AS int) AS n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.commit(1, stock=create_stock_upsert(spark, ("a", 2)), other=failing_write)
    assert not store.has(1) and store.read("stock").collect() == [("a", 1)]
    store.commit(1, stock=create_stock_upsert(spark, ("a", 3)))
    assert store.read("stock").collect() == [("a", 3)]


def test_accumulated_upserts_are_compacted(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(18):
        store.commit(
            batch_id,
            stock=create_stock_upsert(spark, (str(min(batch_id, 2)), batch_id)),
        )
    assert collect_by_key(store.read("stock"), "shop", "pieces") == {
        "0": 0,
        "1": 1,
        "2": 17,
    }
    assert store.read_unmerged("stock").count() == 4
    assert len(store.superseded()) == 17


def test_small_upserts_update_one_bucket_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    def create_bucketed_upsert(n_shops: int, pieces: int) -> Upsert:
        df = spark.range(n_shops).selectExpr(
            "string(id) AS shop", f"{pieces} AS pieces"
        )
        return Upsert(df, ["shop"], bucketed=True)

    monkeypatch.setattr(batch_store, "_MAX_PARTS", 2)
    store = BatchStore(spark, str(tmp_path))
    keys_df = create_dataframe(spark, "shop string", [("0",)])
    store.commit(0, stock=create_bucketed_upsert(50_000, 0))
    base_files = set(store.read("stock").inputFiles())
    for batch_id in (1, 2, 3):
        store.commit(batch_id, stock=create_bucketed_upsert(1, batch_id))
    matched_df = store.read("stock", keys_df)
    assert matched_df.collect() == [("0", 3)]
    assert (
        len(base_files) == 16
        and len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1
    )
    assert len(set(store.read("stock").inputFiles()) - base_files) == 1
    assert dict(store.read("stock").groupBy("pieces").count().collect()) == {
        0: 49_999,
        3: 1,
    }
