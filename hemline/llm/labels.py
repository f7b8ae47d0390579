"""Select labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from hemline.llm.columns import text_or_empty
from hemline.sources.storage import materialise


@dataclass(frozen=True)
class Holdout:
    """Holdout split of the documents where ``crc32(str(doc_id)) % n_folds == fold``."""

    n_folds: int
    fold: int

    def includes(self) -> Column:
        """Return whether a row's ``doc_id`` is held out. Null ids are never held out."""
        doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % self.n_folds
        return doc_fold.eqNullSafe(self.fold)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the documents that are not held out."""
        return labels.where(~self.includes()).select(
            "doc_id", col(label_col).alias("label")
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop null ids and non-binary labels, then deduplicate by ``doc_id``, preferring label 1."""
    label = col("label").try_cast("int")
    valid_labels = labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_labels(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labels that match ``documents``, chosen by a hash of ``doc_id``."""
    matched = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    return materialise(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(size), "drawn-labels"
    )


def join_sampled_texts(documents: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the bounded sample from ``sample_labels``."""
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
