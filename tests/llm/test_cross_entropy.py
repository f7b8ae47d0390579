from __future__ import annotations

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from hemline.llm import cross_entropy
from hemline.llm.cross_entropy import BigramSettings, BigramModelPair
from hemline.llm.kernels import bigrams, buckets, tallies
from hemline.sources.storage import SHUFFLE_CLEANUP_SETTING, materialise
from tests.frames import collect_by_key
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df

TARGET_CORPUS = [
    "the cat sat on the mat",
    "The cat ate",
    "a cat sat",
    "the cat sat",
    None,
]
BACKGROUND_CORPUS = [
    *TARGET_CORPUS,
    "buy now buy now buy",
    "the offer ends now",
    "buy the mat now",
    "now",
]


def compute_reference_loss(
    text: str, corpus: list, vocabulary: set[str], discount: float
) -> float:
    """Compute a text's mean loss directly from the definition of an interpolated bigram model."""

    def extract_bigrams(text: str | None) -> list[tuple]:
        tokens = [
            word if word in vocabulary else 0
            for word in plain.split_words((text or "").lower())
        ]
        return list(zip([None, *tokens], tokens))

    bigram_counts = Counter(
        bigram for text in corpus for bigram in extract_bigrams(text)
    )
    probabilities = []
    for first, second in extract_bigrams(text):
        unigram_count = sum(
            n for (_, word), n in bigram_counts.items() if word == second
        )
        unigram_prob = (unigram_count + 0.5) / (
            bigram_counts.total() + 0.5 * (len(vocabulary) + 1)
        )
        successor_counts = [
            n for (word, _), n in bigram_counts.items() if word == first
        ]
        discounted_count = max(bigram_counts[first, second] - discount, 0)
        probabilities.append(
            (discounted_count + discount * len(successor_counts) * unigram_prob)
            / sum(successor_counts)
            if successor_counts
            else unigram_prob
        )
    return -sum(map(math.log, probabilities)) / max(len(probabilities), 1)


@pytest.mark.parametrize(
    ("discount", "common_share"), [(1, 1e-9), (0.75, 0.05), (0.75, 1)]
)
def test_losses_match_reference_across_frequency_thresholds(
    spark, discount, common_share
):
    models = BigramModelPair.fit(
        create_documents_df(spark, enumerate(TARGET_CORPUS)),
        create_documents_df(spark, enumerate(BACKGROUND_CORPUS)),
        BigramSettings(discount=discount, common_share=common_share),
    )
    texts = [*BACKGROUND_CORPUS, "never seen cat now the"]
    scores = sorted(
        models.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    vocabulary = {"the", "cat", "sat", "mat", "buy", "now"}
    for score, text in zip(scores, texts, strict=True):
        losses = [
            compute_reference_loss(text, corpus, vocabulary, discount)
            for corpus in (TARGET_CORPUS, BACKGROUND_CORPUS)
        ]
        assert score[1:] == pytest.approx(
            (len(plain.split_words(text)), *losses, losses[0] - losses[1])
        )
    assert scores[3].loss_difference < 0 < scores[5].loss_difference


@pytest.mark.parametrize("own_class_share", [0.15, 1])
def test_rare_words_retain_unigram_and_bigram_probabilities(spark, own_class_share):
    models = BigramModelPair.fit(
        create_documents_df(spark, enumerate(TARGET_CORPUS)),
        create_documents_df(spark, enumerate(BACKGROUND_CORPUS)),
        BigramSettings(own_class_share=own_class_share, common_share=0.1),
    )
    texts = [*BACKGROUND_CORPUS, "never seen cat now the", "mat", "buy"]
    scores = sorted(
        models.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    vocabulary = {"the", "cat", "sat", "mat", "buy", "now"}
    for score, text in zip(scores, texts, strict=True):
        for loss, corpus in (
            (score.target_loss, TARGET_CORPUS),
            (score.background_loss, BACKGROUND_CORPUS),
        ):
            assert loss == pytest.approx(
                compute_reference_loss(text, corpus, vocabulary, 1)
            )
    assert scores[-2].loss_difference < scores[-1].loss_difference


@pytest.mark.parametrize("share", [0.15, 1])
def test_loss_depends_on_order_of_rare_and_unknown_words(spark, share):
    target = [f"the silk scarf a{n} b{n} the c{n} wool" for n in range(3)]
    background = [*target, *(f"d{n} the wool coat the silk e{n}" for n in range(4))]
    models = BigramModelPair.fit(
        create_documents_df(spark, enumerate(target)),
        create_documents_df(spark, enumerate(background)),
        BigramSettings(own_class_share=share, common_share=share),
    )
    texts = ["silk scarf", "scarf silk", "scarf x y z wool coat", "x", "", *background]
    scores = sorted(
        models.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    vocabulary = {"the", "silk", "scarf", "wool", "coat"}
    for score, text in zip(scores, texts, strict=True):
        losses = tuple(
            compute_reference_loss(text, corpus, vocabulary, 1)
            for corpus in (target, background)
        )
        assert (score.target_loss, score.background_loss) == pytest.approx(losses)
    assert scores[0].target_loss < scores[1].target_loss


def test_frequent_word_table_stays_bounded_as_vocabulary_grows(spark):
    settings = BigramSettings(own_class_share=0.1, common_share=0.1)
    for n_words in (100, 1_000):
        corpus_df = create_documents_df(
            spark, [(n, f"the w{n} w{n}") for n in range(n_words)]
        )
        models = BigramModelPair.fit(corpus_df, corpus_df, settings)
        assert (len(models.tables.frequent_words), models.rare_gains.count()) == (
            1,
            n_words,
        )


def test_edge_case_rows_with_identical_models(odd_documents):
    scores_df = BigramModelPair.fit(odd_documents, odd_documents).score(odd_documents)
    n_tokens = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        n_tokens[doc_id] += len(plain.split_words(text))
    assert collect_by_key(scores_df, "doc_id", "n_tokens") == dict(n_tokens)
    assert {row.loss_difference for row in scores_df.collect()} == {0}


def test_empty_corpora(spark, no_documents):
    models = BigramModelPair.fit(no_documents, no_documents)
    assert models.score(no_documents).isEmpty()
    assert models.score(create_documents_df(spark, [(1, "all unknown")])).collect() == [
        (1, 2, 0, 0, 0)
    ]


def test_large_corpus_is_joined_in_batches_with_shuffle_cleanup(spark, monkeypatch):
    calls = []
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)

    def materialise_spy(df, label):
        calls.append((label, spark.conf.get(SHUFFLE_CLEANUP_SETTING)))
        return materialise(df, label)

    monkeypatch.setattr(cross_entropy, "materialise", materialise_spy)
    monkeypatch.setattr(cross_entropy, "_TOKENS_WORTH_A_JOIN", 1)
    corpora = (
        create_documents_df(spark, enumerate(corpus))
        for corpus in (TARGET_CORPUS, BACKGROUND_CORPUS)
    )
    models = BigramModelPair.fit(
        *corpora, BigramSettings(own_class_share=0.15, common_share=1)
    )
    texts = [*BACKGROUND_CORPUS, "never seen cat now the"]
    scores = sorted(
        models.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert calls.count(("refunds", "true")) == 4 and ("pairs", "true") in calls
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    vocabulary = {"the", "cat", "sat", "mat", "buy", "now"}
    for score, text in zip(scores, texts, strict=True):
        losses = tuple(
            compute_reference_loss(text, corpus, vocabulary, 1)
            for corpus in (TARGET_CORPUS, BACKGROUND_CORPUS)
        )
        assert (score.target_loss, score.background_loss) == pytest.approx(losses)


def test_counts_are_shuffled_as_one_row_per_bucket_and_run(monkeypatch):
    monkeypatch.setattr(buckets, "RUN_LENGTH", 8_000)
    batch = pa.record_batch({"text": [" ".join(f"w{n}" for n in range(5_000))]})
    rows = pa.Table.from_batches(tallies.count_keys(bigrams.word_keys, 64, [batch] * 3))
    assert len(rows) == 2 * 64
    counts = tallies.word_counts(rows.append_column("model", pa.repeat(1, len(rows))))
    assert counts.drop("key").to_pylist() == [{"target": 0, "background": 3}] * 5_000


def test_losses_are_independent_of_bucket_and_batch_boundaries(spark, monkeypatch):
    session, rng = spark.newSession(), Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(cross_entropy, "_BUCKET_TOKENS", 2)
    monkeypatch.setattr(cross_entropy, "_BUCKET_TEXT_BYTES", 8)
    # Synthetic texts with a skewed distribution: a few frequent words and many rare ones.
    texts = [
        " ".join(f"w{int(60 ** rng.random())}" for _ in range(n)) for n in range(25)
    ]
    corpus_df = create_documents_df(session, enumerate(texts)).repartition(3)
    settings = BigramSettings(own_class_share=0.02, common_share=0.05)
    models = BigramModelPair.fit(corpus_df.where("doc_id < 15"), corpus_df, settings)
    vocabulary = {word for word, n in Counter(" ".join(texts).split()).items() if n > 1}
    for score, text in zip(
        sorted(models.score(corpus_df).collect()), texts, strict=True
    ):
        losses = tuple(
            compute_reference_loss(text, corpus, vocabulary, 1)
            for corpus in (texts[:15], texts)
        )
        assert (score.target_loss, score.background_loss) == pytest.approx(losses)


def test_word_keys_are_case_insensitive_and_do_not_collide():
    # Synthetic words with a one-byte difference at each position, plus unusual whitespace
    # and control characters.
    similar_words = " ".join(
        "a" * n + suffix for n in range(80) for suffix in ("", "b", "B", "\0", "b" * 70)
    )
    texts = [
        "",
        " Über\tüber\x0b\x0cx\r\n",
        "a\xa0b a\x1cb",
        "ab",
        "c",
        "abc",
        " ",
        similar_words,
    ]
    words = [word for text in texts for word in plain.split_words(text.lower())]
    keys = bigrams.word_keys(pa.array(texts)).tolist()
    assert len(set(zip(words, keys, strict=True))) == len(set(words)) == len(set(keys))
    assert not len(bigrams.word_keys(pa.array([""])))
