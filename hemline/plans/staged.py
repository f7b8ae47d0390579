"""A resumable pipeline whose stages can run separately and share state only through files."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hemline.functions.dates import DateLike, to_datetime
from hemline.operators.history import default_snapshot
from hemline.plans import jobs
from hemline.schemas import TRANSACTIONS
from hemline.settings import Settings
from hemline.sources import storage
from hemline.sources.csv import SUCCESS_MARKER
from hemline.sources.tables import read_table

STAGES = ("rfm_scores", "ltv_predictions", "customer_costs", "profit_map")


@dataclass(frozen=True)
class StagedRun:
    """A run that builds the profit map from transactions and labels, saving progress in ``folder``.

    The first launch records the snapshot there, so all stages share it regardless of when they run.
    """

    transactions: str
    labels: str
    folder: str
    snapshot: DateLike | None = None
    settings: Settings = Settings()

    def path(self, stage: str) -> str:
        """Return the output path of a stage."""
        return f"{self.folder}/{stage}"

    def is_finished(self, spark: SparkSession, stage: str) -> bool:
        """Check for the stage's success marker, which Spark writes after the last data file."""
        return storage.exists(spark, f"{self.path(stage)}/{SUCCESS_MARKER}")

    def launch(self, spark: SparkSession, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``until``, and return their names."""
        pending = [
            s
            for s in STAGES[: STAGES.index(until) + 1]
            if not self.is_finished(spark, s)
        ]
        snapshot = self._recorded_snapshot(spark)
        for stage in pending:
            self._run_stage(spark, stage, snapshot)
        return pending

    def _run_stage(self, spark: SparkSession, stage: str, snapshot: str | None) -> None:
        transactions_path = self.transactions
        settings = self.settings
        rfm_path, ltv_path, costs_path, profit_path = map(self.path, STAGES)
        match stage:
            case "rfm_scores":
                jobs.run_rfm_job(spark, transactions_path, rfm_path, snapshot, settings)
            case "ltv_predictions":
                jobs.run_tier_job(spark, self.labels, ltv_path, settings)
            case "customer_costs":
                jobs.run_cost_job(
                    spark,
                    transactions_path,
                    rfm_path,
                    costs_path,
                    snapshot,
                    settings=settings,
                )
            case "profit_map":
                jobs.run_profit_map_job(
                    spark, rfm_path, ltv_path, costs_path, profit_path, settings
                )

    def _recorded_snapshot(self, spark: SparkSession) -> str | None:
        """Return the snapshot from ``run.json``, creating the file on the first launch.

        Raises ``ValueError`` if the inputs or an explicit snapshot differ from the recorded ones.
        """
        path = f"{self.folder}/run.json"
        inputs = [self.transactions, self.labels]
        if not storage.exists(spark, path):
            lines = read_table(spark, self.transactions, TRANSACTIONS, self.settings)
            snapshot = _to_iso_string(
                self.snapshot or lines.agg(default_snapshot()).first()[0]
            )
            storage.publish_text(
                spark, path, json.dumps({"inputs": inputs, "snapshot": snapshot})
            )
        metadata = json.loads(storage.read_text(spark, path))
        if metadata["inputs"] != inputs or _to_iso_string(self.snapshot) not in (
            None,
            metadata["snapshot"],
        ):
            raise ValueError(f"{self.folder} holds another run: {metadata}")
        return metadata["snapshot"]


def _to_iso_string(timestamp: DateLike | None) -> str | None:
    return None if timestamp is None else to_datetime(timestamp).isoformat()
