"""Classify text as toxic or non-toxic by which of two zstandard dictionaries compresses it better.

Toxic documents consist mostly of non-toxic words, so dictionaries trained on full documents differ
mainly by noise. Each dictionary is therefore trained only on the discriminative stems in its
class's documents. A word whose label distribution differs from the rest of its stem is not stemmed.

Text is scored in overlapping windows. The bytes that the toxic dictionary saves on a window are
mapped to a log-likelihood ratio (the evidence), estimated from labelled windows of each class. The
span of windows with the most evidence is compared with a threshold that grows with text length.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.kernels.compression import (
    MAX_SAVING,
    SEPARATOR,
    STEM_LETTERS,
    ClassDictionaries,
    stems,
    strongest_stretch,
    strongest_stretch_of_texts,
    window_savings,
    words,
)
from hemline.llm.labels import sample_labels, join_sampled_texts, clean_labels
from hemline.operators.skew import broadcast_if_small
from hemline.sources.storage import materialise, publish_text, read_text

THRESHOLD = 0.5

_SPAN_SCHEMA = "evidence double, n_windows bigint"
_SHINGLE_WORDS = 4
# Assumed fraction of mislabelled windows, which bounds the evidence from any single window.
_LABEL_NOISE = 0.003
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling and feature selection settings for dictionary training.

    Training uses at most ``documents_per_class`` labelled documents per class, and from those at
    most ``max_training_stems`` stems. Calibration uses all labels. A stem is discriminative if it
    is at least ``min_ratio`` times as frequent in one class as in the other, with a G statistic of
    at least ``min_evidence``. The same G threshold, over all labels, selects stemming exceptions.
    """

    documents_per_class: int = 8_000
    max_training_stems: int = 1_000_000
    dictionary_bytes: int = 65_536
    min_ratio: float = 6.0
    min_evidence: float = 22.0


@dataclass(frozen=True)
class ToxicityModel:
    """Class dictionaries, the evidence for each byte saving, and logistic model coefficients."""

    dictionaries: ClassDictionaries
    window_weights: tuple[float, ...]
    coefficients: tuple[float, ...]
    whole_words: tuple[str, ...] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        dictionaries = [content.hex() for content in self.dictionaries]
        publish_text(
            spark, path, json.dumps({**vars(self), "dictionaries": dictionaries})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        saved = json.loads(read_text(spark, path))
        dictionaries = ClassDictionaries(*map(bytes.fromhex, saved["dictionaries"]))
        weights = tuple(saved["window_weights"])
        coefficients = tuple(saved["coefficients"])
        return cls(
            dictionaries, weights, coefficients, tuple(saved.get("whole_words", ()))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic.

        Null or empty text counts as one window with no evidence. Every row is scored, including
        those with null or duplicate ids. Other columns are ignored.
        """
        return self._scored(documents, col("doc_id"))

    def keep(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        scored = self._scored(documents, struct("*").alias("row"))
        return scored.where(col("score") < threshold).select("row.*")

    def _scored(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        kernel = partial(
            strongest_stretch_of_texts,
            self.dictionaries,
            self.whole_words,
            self.window_weights,
        )
        span = apply_kernel(text_or_empty(), kernel, _SPAN_SCHEMA).alias("stretch")
        return _with_score(documents.select(passthrough_col, span), self.coefficients)


@dataclass(frozen=True)
class ToxicityFit:
    """A fitted model and its ``scores`` for the input documents, which avoid a second pass."""

    model: ToxicityModel
    scores: DataFrame


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityFit:
    """Fit a model on ``labels``, a DataFrame of ``doc_id`` and ``label`` where 1 means toxic.

    Null labels and labels for unknown documents are ignored. With no toxic examples, or no labels
    at all, every text scores below the threshold.
    """
    labels = materialise(clean_labels(labels), "labels")
    stemming_exceptions = find_stemming_exceptions(documents, labels, settings)
    dictionaries = train_dictionaries(documents, labels, settings, stemming_exceptions)
    kernel = partial(window_savings, dictionaries, stemming_exceptions)
    savings = apply_kernel(text_or_empty(), kernel, "array<tinyint>")
    doc_savings = materialise(
        documents.select("doc_id", savings.alias("savings")), "savings"
    )
    labelled = materialise(
        doc_savings.join(labels, "doc_id").drop("doc_id"), "labelled-savings"
    )
    weights = _fit_window_weights(labelled)
    coefficients = _fit_coefficients(_with_span_evidence(labelled, weights))
    model = ToxicityModel(dictionaries, weights, coefficients, stemming_exceptions)
    return ToxicityFit(
        model,
        _with_score(_with_span_evidence(doc_savings, weights), model.coefficients),
    )


def find_stemming_exceptions(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> tuple[str, ...]:
    """Find words whose dominant class, over all labels, differs from the rest of their stem."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = _deduplicate_examples(texts.join(broadcast_if_small(labels), "doc_id"))
    occurrences = examples.select("label", explode("words").alias("word"))
    classes = ("ordinary", "toxic")
    by_class = (
        count_if(col("label") == n).alias(name) for n, name in enumerate(classes)
    )
    stem = substring("word", 1, STEM_LETTERS)
    counts = materialise(
        occurrences.groupBy("word").agg(*by_class).withColumn("stem", stem), "words"
    )
    priors = _class_shares(*(n or 0 for n in counts.agg(*map(F.sum, classes)).first()))
    by_stem = counts.groupBy("stem").agg(
        *(F.sum(name).alias(f"stem_{name}") for name in classes)
    )

    word_counts, stem_counts = (
        [col(prefix + name) for name in classes] for prefix in ("", "stem_")
    )
    other_counts = [n_stem - n_word for n_stem, n_word in zip(stem_counts, word_counts)]
    stem_priors = [n / sum(stem_counts) for n in stem_counts]
    g_stat = _g_statistic(word_counts, stem_priors) + _g_statistic(
        other_counts, stem_priors
    )
    word_class, other_class = (
        _dominant_class(n, priors, settings.min_ratio)
        for n in (word_counts, other_counts)
    )
    is_exception = (g_stat >= settings.min_evidence) & ~word_class.eqNullSafe(
        other_class
    )
    exceptions = counts.join(by_stem, "stem").where(is_exception).select("word")
    return tuple(sorted(word for (word,) in exceptions.collect()))


def train_dictionaries(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    stemming_exceptions: Sequence[str] = (),
) -> ClassDictionaries:
    """Train one dictionary per class on the discriminative stems in a sample of its documents."""
    non_toxic, toxic = (
        sample_labels(
            documents, labels.where(col("label") == label), settings.documents_per_class
        )
        for label in (0, 1)
    )
    examples = _deduplicate_examples(
        join_sampled_texts(documents, non_toxic.union(toxic))
    )
    stemmed = apply_kernel(
        col("words"), partial(stems, stemming_exceptions), "array<string>"
    )
    examples = materialise(
        examples.select("label", "example", stemmed.alias("stems")), "stemmed"
    )
    occurrences = examples.select("label", "example", explode("stems").alias("stem"))
    samples = (
        occurrences.join(
            _select_discriminative_stems(occurrences, settings), ["label", "stem"]
        )
        .orderBy(xxhash64("example", "stem"))
        .limit(settings.max_training_stems)
        .groupBy("label", "example")
        .agg(sort_array(collect_set("stem")).alias("stems"))
    )
    by_class: tuple[list[bytes], list[bytes]] = ([], [])
    for label, _, doc_stems in sorted(samples.collect()):
        by_class[label].append(
            "".join(f"{SEPARATOR}{s}{SEPARATOR}\n" for s in doc_stems).encode()
        )
    return ClassDictionaries(
        *(_train_dictionary(texts, settings.dictionary_bytes) for texts in by_class)
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate documents within each class and return the distinct ``words`` per ``example``.

    Documents with the same minimum shingle hash count as one example. Otherwise every rare word in
    a heavily duplicated document would look discriminative for its class.
    """
    tokens = col("words")
    shingles = transform(
        tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, _SHINGLE_WORDS))
    )
    return materialise(
        sample.select(
            "label", apply_kernel(col("text"), words, "array<string>").alias("words")
        )
        .groupBy("label", array_min(shingles).alias("example"))
        .agg(F.min(array_remove(array_distinct(tokens), "")).alias("words")),
        "examples",
    )


def _select_discriminative_stems(
    occurrences: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return each ``stem`` that is significantly more frequent in one class, with its ``label``.

    The non-toxic class rarely has significant stems. It is padded with its top-ranked stems to
    match the toxic class, so the dictionaries are similar in size and chance matches favour neither.
    """
    totals = dict(occurrences.groupBy("label").count().collect())
    priors = _class_shares(totals.get(0, 0), totals.get(1, 0))
    counts = occurrences.groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_toxic")
    )
    observed = (col("n") - col("n_toxic"), col("n_toxic"))
    label = _dominant_class(observed, priors, settings.min_ratio).alias("label")
    scored = counts.select(
        label, "stem", _g_statistic(observed, priors).alias("evidence")
    )
    candidates = materialise(scored.where("label IS NOT NULL"), "stems")
    significant = candidates.where(col("evidence") >= settings.min_evidence)
    non_toxic = candidates.where("label = 0").orderBy(desc("evidence"), "stem")
    return significant.union(
        non_toxic.limit(significant.where("label = 1").count())
    ).distinct()


def _class_shares(n_non_toxic: int, n_toxic: int) -> tuple[float, float]:
    toxic_prior = (n_toxic + 1) / (n_non_toxic + n_toxic + 2)
    return 1 - toxic_prior, toxic_prior


def _lifts(
    observed: Sequence[Column], priors: Sequence[Column | float]
) -> list[Column]:
    return [try_divide(n, sum(observed) * prior) for n, prior in zip(observed, priors)]


def _g_statistic(
    observed: Sequence[Column], priors: Sequence[Column | float]
) -> Column:
    """Compute the G-test statistic of the observed class counts against the class priors."""
    lifts = _lifts(observed, priors)
    return 2 * sum(coalesce(n * log(lift), lit(0)) for n, lift in zip(observed, lifts))


def _dominant_class(
    observed: Sequence[Column], priors: Sequence[float], min_ratio: float
) -> Column:
    """Return the label whose lift is at least ``min_ratio`` times the other's, or null if none."""
    lifts = _lifts(observed, priors)
    meets_min_ratio = greatest(*lifts) >= min_ratio * least(*lifts)
    return when(meets_min_ratio, (lifts[1] > lifts[0]).cast("int"))


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated samples if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


def _fit_window_weights(labelled: DataFrame) -> tuple[float, ...]:
    """Estimate the toxic versus non-toxic log-likelihood ratio for each byte saving."""
    counts = np.zeros((2, 2 * MAX_SAVING + 1))
    windows = labelled.select("label", explode("savings").alias("saving"))
    for label, saving, count in windows.groupBy("label", "saving").count().collect():
        counts[label, saving + MAX_SAVING] = count
    smoothing = (_LABEL_NOISE * counts.sum(axis=0) + 1) / (counts.sum() + 1)
    non_toxic, toxic = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + smoothing
    )
    return tuple(np.log(toxic / non_toxic).tolist())


def _with_span_evidence(
    doc_savings: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    span = apply_kernel(
        col("savings"), partial(strongest_stretch, weights), _SPAN_SCHEMA
    )
    return doc_savings.withColumn("stretch", span).drop("savings")


def _with_score(spans: DataFrame, coefficients: tuple[float, ...]) -> DataFrame:
    log_odds = sum(
        feature * weight
        for feature, weight in zip(_regression_features(), coefficients)
    )
    return spans.withColumn("score", 1 / (1 + exp(-log_odds))).drop("stretch")


def _regression_features() -> list[Column]:
    return [lit(1.0), log1p("stretch.evidence"), log("stretch.n_windows")]


def _fit_coefficients(labelled: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on all labels, aggregated into bins of the log-scaled features."""
    feature_bin = array(
        *(F.round(feature, 1) for feature in _regression_features())
    ).alias("cell")
    bin_counts = (
        labelled.groupBy(feature_bin).agg(F.count("*"), F.sum("label")).collect()
    )
    # Add one non-toxic pseudo-observation with no evidence, so a fit without labels flags nothing.
    features, n_total, n_toxic = map(
        np.array, zip(([1.0, 0.0, 0.0], 1, 0), *sorted(bin_counts))
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_total * probs - n_toxic) + _L2_PENALTY * weights
        hessian = features.T * (n_total * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return tuple(weights.tolist())
