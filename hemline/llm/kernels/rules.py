"""Evaluate quality rules, either independently for profiling or as a short-circuiting cascade."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa

from hemline.llm.kernels.arrays import utf8_bytes
from hemline.llm.kernels.measures import TextMetrics


class QualityRule(NamedTuple):
    """Rejects a text whose ``measure`` is outside the inclusive range ``[least, most]``."""

    measure: str
    least: float = -math.inf
    most: float = math.inf

    def rejects(self, metrics: TextMetrics) -> bool:
        return not self.least <= metrics[self.measure] <= self.most


def try_each(rules: Sequence[QualityRule], texts: pa.Array) -> pa.Array:
    """Return a rejection flag and CPU time per text and rule, without sharing cached metrics."""

    def profile_rule(rule: QualityRule, text: bytes) -> tuple[bool, int]:
        start_ns = time.thread_time_ns()
        return rule.rejects(TextMetrics(text)), time.thread_time_ns() - start_ns

    trials = [
        [profile_rule(rule, text) for rule in rules] for text in utf8_bytes(texts)
    ]
    return pa.array(
        trials, pa.list_(pa.struct([("rejects", pa.bool_()), ("nanos", pa.int64())]))
    )


def try_in_turn(
    rules: Sequence[QualityRule], counts: Sequence[str], texts: pa.Array
) -> pa.Array:
    """Return the first failing rule's metric name (or null) and the requested counts per text."""

    def evaluate_rules(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.measure for rule in rules if rule.rejects(metrics)), None
        )
        return rejected_by, *(metrics[name] for name in counts)

    schema = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in counts)]
    )
    return pa.array(
        [evaluate_rules(TextMetrics(text)) for text in utf8_bytes(texts)], schema
    )
