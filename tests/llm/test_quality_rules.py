from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hemline.llm.kernels.measures import METRIC_DEFINITIONS, TextMetrics
from hemline.llm.kernels.rules import QualityRule, try_in_turn
from hemline.llm.quality_rules import DEFAULT_RULES, RuleCascade
from tests.frames import collect_by_key
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, prose

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@given(st.text(" \n\r\x0b\x1c\xa0ab#<é\U0001f457", max_size=60))
def test_counts_match_reference(text):
    metrics = TextMetrics(text.encode())
    assert tuple(metrics[name] for name in COUNT_COLUMNS) == plain.compute_text_counts(
        text
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    noop_rule = QualityRule("digit_share", most=1)
    expensive_rule = QualityRule("repeat_word_share", most=0.5)
    cheap_rule = QualityRule("n_symbols", most=0)
    texts = [prose(n, 3000) if n % 2 else f"# {prose(n, 1000)}" * 3 for n in range(40)]
    cascade = RuleCascade.tuned_for(
        create_documents_df(spark, enumerate(texts)),
        [noop_rule, expensive_rule, cheap_rule],
    )
    order = [(step.rule, step.rejected_share) for step in cascade.steps]
    assert order == [(cheap_rule, 0.5), (expensive_rule, 0.5), (noop_rule, 0)]


def test_rules_short_circuit_on_first_rejection(monkeypatch):
    evaluated_texts = []
    monkeypatch.setitem(
        METRIC_DEFINITIONS,
        "spy",
        lambda metrics: evaluated_texts.append(metrics["text"]) or 0,
    )
    verdicts = try_in_turn(
        [QualityRule("n_words", least=2), QualityRule("spy")],
        (),
        pa.array(["a", "a b"]),
    )
    assert verdicts.field("rejected_by").to_pylist() == ["n_words", None]
    assert evaluated_texts == [b"a b"]


def test_rejects_low_quality_texts_regardless_of_rule_order(spark):
    text = prose(1)
    # Deliberately corrupted copies of the synthetic text.
    corrupted_texts = [
        prose(1, 49),
        text * 3,
        text.upper(),
        *(text.replace(" ", f"{s} ") for s in "|!"),
    ]
    documents_df = create_documents_df(
        spark, enumerate([text, prose(2, 50), *corrupted_texts])
    )
    cascade = RuleCascade.tuned_for(documents_df)
    for ordered_cascade in (cascade, RuleCascade(cascade.steps[::-1])):
        assert collect_by_key(
            ordered_cascade.judge(documents_df), "doc_id", "kept"
        ) == {n: n < 2 for n in range(7)}


def test_edge_case_rows(odd_documents):
    cascade = RuleCascade.tuned_for(odd_documents)
    counts_df = cascade.judge(odd_documents, COUNT_COLUMNS).select(
        "doc_id", *COUNT_COLUMNS
    )
    expected = [
        (doc_id, *plain.compute_text_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(counts_df.collect()) == Counter(expected)
    filtered_df = cascade.keep(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [6, 6, 7, 7, 9, None, -(2**63)]
    )


def test_empty_input(no_documents):
    cascade = RuleCascade.tuned_for(no_documents)
    assert tuple(step.rule for step in cascade.steps) == DEFAULT_RULES
    assert cascade.judge(no_documents).isEmpty()


def test_unknown_metric_raises(no_documents):
    with pytest.raises(ValueError, match="beauty"):
        RuleCascade.tuned_for(no_documents, [QualityRule("beauty")])
