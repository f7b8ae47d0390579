"""Synthetic test documents: text built from random syllables, plus edge-case rows."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_dataframe

WORDS = [
    "".join(syllables)
    for syllables in product(("ka", "lo", "mi", "ne", "ru", "sé", "ta"), repeat=4)
]
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "count",
        "key_0",
        "label",
        "score",
        "savings",
        "verdict",
        "kept",
        "host",
        "address",
    ),
    *(
        "ids",
        "length",
        "offset",
        "piece",
        "findings",
        "blob_id",
        "fingerprint",
        "identity",
        "root",
    ),
    *(
        "term",
        "terms",
        "digest",
        "signatures",
        "position",
        "pair",
        "target",
        "rest",
        "a.b",
    ),
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = Random(seed)
    separators = [" "] * 20 + [". ", ", ", ".\n"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(n_words)
    ).strip()


UNUSUAL_CHARACTERS = (
    "İ ΟΔΟΣ e\u0301 \u0301x 東京\u3000\U0001f457\x00\x1c\x85\xa0it's 1²\U0010ffff"
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(7)),
    (7, prose(77)),
    (None, prose(8)),
    (None, None),
    (-(2**63), prose(6)),
    (2**63 - 1, UNUSUAL_CHARACTERS),
    (9, prose(9, 40_000)),
    (10, "a" * 30_000 + " <|endoftext|>"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", rows)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, label int", rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
