"""Interpretable quality classifier with a lookup table per feature and a few pairwise interactions.

The features describe text structure rather than vocabulary, so one model works across many
languages. It is trained on a bounded sample of labelled documents. Scoring is a single pass with
no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.cyclic_boosting import BoostingSettings, fit_additive_model
from hemline.llm.kernels.additive import AdditiveModel, feature_lists, text_chances
from hemline.llm.labels import sample_labels, join_sampled_texts, clean_labels
from hemline.sources.storage import publish_text, read_text

FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "exclamations_per_word",
    "full_stops_per_word",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeat_word_share",
    "dup_line_share",
    "ended_line_share",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over named text metrics."""

    features: tuple[str, ...]
    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labels: int = 30_000,
        features: Sequence[str] = FEATURES,
        settings: BoostingSettings = BoostingSettings(),
    ) -> QualityModel:
        """Train on up to ``max_labels`` rows of ``doc_id`` and ``label`` (1 means high quality).

        Null labels and labels with no matching document are ignored, and duplicate ids count once.
        If there are no labels, every text scores 0.5.
        """
        sample = join_sampled_texts(
            documents, sample_labels(documents, clean_labels(labels), max_labels)
        )
        features_col = apply_kernel(
            col("text"), partial(feature_lists, features), "array<double>"
        )
        rows = (
            sample.select("doc_id", "label", features_col.alias("features"))
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        matrix = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(features))
        )
        return cls(
            tuple(features),
            fit_additive_model(matrix, rows["label"].to_numpy(), settings),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        payload = {
            "features": self.features,
            "intercept": self.additive.intercept,
            "edges": self.additive.edges,
            "tables": list(self.additive.tables.items()),
        }
        publish_text(spark, path, json.dumps(payload, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model from a JSON file written by ``save``."""
        payload = json.loads(read_text(spark, path))
        tables = {tuple(term): np.array(table) for term, table in payload["tables"]}
        edges = list(map(np.array, payload["edges"]))
        return cls(
            tuple(payload["features"]),
            AdditiveModel(payload["intercept"], edges, tables),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is high quality.

        All features of a null or empty text are 0. Every row is scored, even with a null or
        duplicate id. Other columns are ignored.
        """
        kernel = partial(text_chances, self.features, self.additive)
        return documents.select(
            "doc_id", apply_kernel(text_or_empty(), kernel, "double").alias("score")
        )

    def influences(self) -> dict[tuple[str, ...], float]:
        """Return the importance (log-odds range) of each feature or pair, in descending order."""
        importances = {
            tuple(self.features[feature] for feature in term): float(np.ptp(table))
            for term, table in self.additive.tables.items()
        }
        return dict(sorted(importances.items(), key=lambda entry: -entry[1]))
