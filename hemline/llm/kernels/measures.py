"""Lazily computed counts and ratios that describe the structure of a text.

Words are split on ASCII whitespace and lines on line feeds. A ratio is 0 when there is nothing
to count.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Callable
from typing import Any

import numpy as np

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


class TextMetrics(dict):
    """Metrics for one UTF-8 text, keyed by name. Each is computed on first access and cached."""

    def __init__(self, text: bytes) -> None:
        super().__init__(text=text)

    def __missing__(self, name: str) -> Any:
        value = self[name] = METRIC_DEFINITIONS[name](self)
        return value


MetricFn = Callable[[TextMetrics], Any]


def _byte_count_metric(byte_values: bytes | range) -> MetricFn:
    byte_indices = list(byte_values)
    return lambda of: int(of["byte_counts"][byte_indices].sum())


def _ratio_metric(numerator: str, denominator: str) -> MetricFn:
    return lambda of: of[numerator] / max(of[denominator], 1)


def _count_repeated_words(of: TextMetrics) -> int:
    """Count the words covered by a word trigram that occurs more than once."""
    ngrams = list(zip(*(of["words"][offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))


METRIC_DEFINITIONS: dict[str, MetricFn] = {
    "words": lambda of: of["text"].split(),
    "lines": lambda of: [line for line in of["text"].split(b"\n") if line.strip()],
    "byte_counts": lambda of: np.bincount(
        np.frombuffer(of["text"], np.uint8), minlength=256
    ),
    "word_counts": lambda of: Counter(of["words"]),
    # Character counts. In UTF-8, each non-ASCII character has exactly one byte >= 0xC0.
    "n_ascii": _byte_count_metric(range(0x80)),
    "n_beyond_ascii": _byte_count_metric(range(0xC0, 0x100)),
    "n_spaces": _byte_count_metric(string.whitespace.encode()),
    "n_capitals": _byte_count_metric(string.ascii_uppercase.encode()),
    "n_digits": _byte_count_metric(string.digits.encode()),
    "n_punctuation": _byte_count_metric(string.punctuation.encode()),
    "n_symbols": _byte_count_metric(_SYMBOLS.encode()),
    "n_exclamations": _byte_count_metric(b"!"),
    "n_full_stops": _byte_count_metric(b"."),
    "word_chars": lambda of: of["n_ascii"] + of["n_beyond_ascii"] - of["n_spaces"],
    # Word and line counts.
    "n_words": lambda of: len(of["words"]),
    "n_distinct_words": lambda of: len(of["word_counts"]),
    "n_top_word": lambda of: max(of["word_counts"].values(), default=0),
    "n_doubled_words": lambda of: sum(map(operator.eq, of["words"], of["words"][1:])),
    "n_repeat_words": _count_repeated_words,
    "n_lines": lambda of: len(of["lines"]),
    "n_dup_lines": lambda of: of["n_lines"] - len(set(of["lines"])),
    "n_ended_lines": lambda of: sum(
        line.rstrip().endswith(_SENTENCE_ENDS) for line in of["lines"]
    ),
    # Ratios.
    "mean_word_length": _ratio_metric("word_chars", "n_words"),
    "words_per_line": _ratio_metric("n_words", "n_lines"),
    "symbols_per_word": _ratio_metric("n_symbols", "n_words"),
    "exclamations_per_word": _ratio_metric("n_exclamations", "n_words"),
    "full_stops_per_word": _ratio_metric("n_full_stops", "n_words"),
    "capital_share": _ratio_metric("n_capitals", "word_chars"),
    "digit_share": _ratio_metric("n_digits", "word_chars"),
    "punctuation_share": _ratio_metric("n_punctuation", "word_chars"),
    "distinct_word_share": _ratio_metric("n_distinct_words", "n_words"),
    "top_word_share": _ratio_metric("n_top_word", "n_words"),
    "doubled_word_share": _ratio_metric("n_doubled_words", "n_words"),
    "repeat_word_share": _ratio_metric("n_repeat_words", "n_words"),
    "dup_line_share": _ratio_metric("n_dup_lines", "n_lines"),
    "ended_line_share": _ratio_metric("n_ended_lines", "n_lines"),
}
