from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from hemline.llm.cyclic_boosting import BoostingSettings, fit_additive_model
from hemline.llm.labels import Holdout, sample_labels, clean_labels
from hemline.llm.quality_model import QualityModel
from hemline.llm.toxicity import ToxicityModel, fit_toxicity
from tests.compare import assert_same_rows
from tests.frames import collect_by_key
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, labels, prose

# Synthetic stand-ins for toxic and polite words.
TOXIC_WORDS = ["grubworm", "Dolt", "fopdoodle", "zounderkite"]
POLITE_WORDS = ["thanks", "welcome"]
N_DOCUMENTS, N_LABELLED = 400, 300
EDGE_CASE_LABELS = [
    (1, 0),
    (1, 1),
    (2, None),
    (None, 1),
    (4, 7),
    (6, 1),
    (6, 1),
    (9, 0),
    (404, 1),
]


def is_low_quality(doc_id: int) -> bool:
    return doc_id % 4 == 0


def comment(doc_id: int) -> str:
    rng = Random(doc_id)
    words = prose(doc_id, 40 + doc_id % 100).split(" ")
    for _ in range(3):
        extra_word = rng.choice(
            TOXIC_WORDS if is_low_quality(doc_id) else [*POLITE_WORDS, *[""] * 6]
        )
        words.insert(rng.randrange(len(words)), extra_word)
    return " ".join(words)


def generate_page_text(doc_id: int) -> str:
    """Generate page text, corrupted in one of three ways for low-quality documents."""
    text = prose(doc_id, 40 + doc_id % 100)
    corrupted_texts = [text.upper(), text.replace(" ", " | "), text[:60] * 10]
    return corrupted_texts[doc_id % 3] if is_low_quality(doc_id) else text


@pytest.fixture(scope="module")
def comments(spark):
    return create_documents_df(spark, [(n, comment(n)) for n in range(N_DOCUMENTS)])


@pytest.fixture(scope="module")
def toxicity(spark, comments):
    labels_df = labels(spark, [(n, int(is_low_quality(n))) for n in range(N_LABELLED)])
    return fit_toxicity(comments, labels_df)


def test_detects_unlabelled_toxic_comments(toxicity, comments):
    scores = collect_by_key(toxicity.scores, "doc_id", "score")
    assert all(
        (scores[n] >= 0.5) == is_low_quality(n) for n in range(N_LABELLED, N_DOCUMENTS)
    )
    assert_same_rows(toxicity.model.score(comments.repartition(5)), toxicity.scores)


def test_toxicity_scores_match_after_save_and_load(spark, toxicity, comments, tmp_path):
    toxicity.model.save(spark, f"{tmp_path}/model.json")
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert_same_rows(loaded_model.score(comments), toxicity.scores)


def test_dictionaries_contain_class_specific_terms(toxicity):
    non_toxic, toxic = toxicity.model.dictionaries
    assert b" grubw " in toxic and b" thank " not in toxic
    assert b" thank " in non_toxic and b" grubw " not in non_toxic


@pytest.mark.parametrize(
    ("harmless", "every"), [("grubwood", 1), ("grubwood", 11), ("grubw", 11)]
)
def test_distinguishes_words_with_shared_prefix(spark, tmp_path, harmless, every):
    # The synthetic toxic and harmless words share a five-letter prefix.
    def generate_text(n: int) -> str:
        extra_word = (
            "grubworm" if is_low_quality(n) else harmless if n % every == 0 else ""
        )
        return " ".join(f"{prose(3 * n + part, 20)} {extra_word}" for part in range(3))

    documents_df = create_documents_df(
        spark, [(n, generate_text(n)) for n in range(N_DOCUMENTS)]
    )
    fit = fit_toxicity(
        documents_df,
        labels(spark, [(n, int(is_low_quality(n))) for n in range(N_LABELLED)]),
    )
    scores = collect_by_key(fit.scores, "doc_id", "score")
    assert all(
        (scores[n] >= 0.5) == is_low_quality(n) for n in range(N_LABELLED, N_DOCUMENTS)
    )
    fit.model.save(spark, f"{tmp_path}/model.json")
    assert_same_rows(
        ToxicityModel.load(spark, f"{tmp_path}/model.json").score(documents_df),
        fit.scores,
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, toxicity):
    long_text = prose(1, 20_000)
    toxic_passage = " ".join(map(comment, range(0, 80, 4)))
    documents_df = create_documents_df(
        spark, [(1, long_text), (2, f"{long_text} {toxic_passage}")]
    )
    assert [row.doc_id for row in toxicity.model.keep(documents_df).collect()] == [1]


def test_keeps_non_toxic_edge_case_rows(toxicity, odd_documents):
    assert_same_rows(toxicity.model.keep(odd_documents), odd_documents)


def test_detects_unlabelled_low_quality_pages(spark, tmp_path):
    pages_df = create_documents_df(
        spark, [(n, generate_page_text(n)) for n in range(N_DOCUMENTS)]
    )
    labels_df = labels(
        spark, [(n, int(not is_low_quality(n))) for n in range(N_LABELLED)]
    )
    model = QualityModel.fit(pages_df, labels_df)
    scores = collect_by_key(model.score(pages_df), "doc_id", "score")
    assert all(
        (scores[n] < 0.7) == is_low_quality(n) for n in range(N_LABELLED, N_DOCUMENTS)
    )
    assert (
        model.influences()["capital_share",] > model.influences()["digit_share",] == 0
    )
    QualityModel.fit(pages_df.repartition(5), labels_df).save(
        spark, f"{tmp_path}/model.json"
    )
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert collect_by_key(loaded_model.score(pages_df), "doc_id", "score") == scores


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(n_pairs: int) -> float:
        settings = BoostingSettings(n_pairs=n_pairs)
        model = fit_additive_model(
            features[:3000], targets[:3000].astype(int), settings
        )
        return ((model.chances(features[3000:]) > 0.5) == targets[3000:]).mean()

    assert compute_accuracy(0) < 0.6 < 0.95 < compute_accuracy(1)


@pytest.mark.parametrize(
    "known", [EDGE_CASE_LABELS, [(6, 0)], []], ids=["odd", "one class", "none"]
)
def test_edge_case_rows_and_labels(spark, odd_documents, known):
    quality_scores = (
        QualityModel.fit(odd_documents, labels(spark, known))
        .score(odd_documents)
        .collect()
    )
    toxicity_scores = fit_toxicity(odd_documents, labels(spark, known)).scores.collect()
    for scores in (quality_scores, toxicity_scores):
        assert Counter(row.doc_id for row in scores) == Counter(
            row[0] for row in EDGE_CASE_ROWS
        )
        assert all(0 <= row.score <= 1 for row in scores)
    assert known or {row.score for row in quality_scores} == {0.5}
    assert known == EDGE_CASE_LABELS or max(row.score for row in toxicity_scores) < 0.5


def test_empty_input(spark, no_documents):
    labels_df = labels(spark, EDGE_CASE_LABELS)
    assert QualityModel.fit(no_documents, labels_df).score(no_documents).isEmpty()
    assert fit_toxicity(no_documents, labels_df).scores.isEmpty()


def test_training_labels_are_cleaned_sampled_and_split(spark, odd_documents):
    valid_labels_df = clean_labels(labels(spark, EDGE_CASE_LABELS))
    assert collect_by_key(valid_labels_df, "doc_id", "label") == {
        1: 1,
        6: 1,
        9: 0,
        404: 1,
    }
    sampled_ids = {
        row.doc_id for row in sample_labels(odd_documents, valid_labels_df, 2).collect()
    }
    assert len(sampled_ids) == 2 and sampled_ids < {1, 6, 9}
    training_df = Holdout(n_folds=5, fold=3).training_labels(valid_labels_df, "label")
    assert (
        1 not in collect_by_key(training_df, "doc_id", "label")
        and not training_df.isEmpty()
    )
