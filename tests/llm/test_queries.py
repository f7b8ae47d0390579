"""Tests for the built-in report queries on the sample tables."""

from __future__ import annotations

import math
import zlib
from hashlib import sha256

import pytest

from hemline.llm import queries, queries_sql, secrets
from hemline.llm.byte_bpe import SPLIT_PATTERN
from hemline.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key
from tests.llm import plain


@pytest.fixture(scope="module")
def texts(model_dir) -> dict[int, str]:
    rows = run_sql("SELECT doc_id, coalesce(text, '') FROM documents", model_dir)
    return dict(zip(*rows.to_pydict().values()))


def test_url_verdicts(spark, model_dir):
    expected = run_sql(queries_sql.URL_VERDICTS_SQL, model_dir)
    assert_same_rows(queries.url_verdicts(spark, model_dir), expected)


def test_rule_verdicts(spark, model_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, model_dir)
    assert_same_rows(
        verdicts_df.drop("kept"), run_sql(queries_sql.BASE_RULE_COUNTS_SQL, model_dir)
    )
    labelled = verdicts_df.toPandas().merge(
        run_sql("FROM labels", model_dir).to_pandas()
    )
    assert (
        labelled.kept == (~labelled.base_failed & (labelled.quality == 1))
    ).mean() > 0.97


def test_packed_chunks(spark, model_dir, texts):
    chunks = queries.packed_chunks(spark, model_dir).collect()
    sequence_lengths = plain.get_sequence_lengths(chunks, 2048)
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_secret_findings(spark, model_dir, texts):
    rows = queries.secret_findings(spark, model_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain.find_secret_spans(texts[row.doc_id], secrets.BASE_RULES)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_duplicate_groups(spark, model_dir, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in plain.find_connected_components(
            fingerprints
        ).items()
    }
    groups_df = queries.duplicate_groups(spark, model_dir)
    assert (
        collect_by_key(groups_df, "doc_id", "fingerprint", "component_id") == expected
    )


def test_token_round_trips(spark, model_dir, texts):
    reference = plain.load_tiktoken_encoding(
        vocabulary_path(queries.BYTE_VOCABULARY), SPLIT_PATTERN
    )
    round_trips_df = queries.token_round_trips(spark, model_dir)
    actual = collect_by_key(
        round_trips_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
    for doc_id, text in texts.items():
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (plain.pack_token_ids(ids), text.encode())
        )
        assert actual[doc_id] == (len(ids), *digests)


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, n_folds, fold):
    data_dir = f"{data_root}/sf0.1"
    scores = query(spark, data_dir).toPandas()
    fold_ids = [zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in scores.doc_id]
    assert scores.held_out.tolist() == [fold_id == fold for fold_id in fold_ids]
    held_out = scores[scores.held_out].merge(
        run_sql("FROM labels", data_dir).to_pandas()
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.88
