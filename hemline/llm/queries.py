"""Predefined reports over a directory of ``documents``, ``labels`` and ``pages`` Parquet tables.

Each report is a function of ``(spark, data_dir)`` that runs one operator over a full table. Large
outputs such as token ids are returned as hashes, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from hemline.llm import packing, quality_rules, secrets, toxicity
from hemline.llm.byte_bpe import ByteBpe
from hemline.llm.columns import hex64
from hemline.llm.cross_entropy import BigramModelPair
from hemline.llm.labels import Holdout
from hemline.llm.quality_model import QualityModel
from hemline.llm.simhash import near_duplicate_groups
from hemline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from hemline.llm.vocabularies import vocabulary_path
from hemline.operators.skew import broadcast_if_small
from hemline.sources.storage import materialise, scratch_path

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_HOLDOUT = Holdout(n_folds=4, fold=2)
QUALITY_THRESHOLD = 0.7
TOXICITY_HOLDOUT = Holdout(n_folds=5, fold=0)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def packed_chunks(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ids' CRC."""
    tokenizer_path = vocabulary_path(PACKING_VOCABULARY, vocab_dir)
    chunks = packing.tokenize_and_chunk(
        read_corpus_table(spark, data_dir), tokenizer_path
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash for base rules.

    Reuse the same ``ledger_dir`` across runs to scan incrementally.
    """
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scanned = secrets.SecretLedger(
        spark, ledger_dir or scratch_path(spark, "ledger")
    ).scan(documents)
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's loss under a high-quality model minus its loss under a corpus model."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    positive_ids = broadcast_if_small(
        labels.where(col("quality") == 1).select("doc_id")
    )
    target = materialise(
        documents.join(positive_ids, "doc_id", "left_semi").select("text"), "target"
    )
    return BigramModelPair.fit(target, documents).score(documents)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return clusters.withColumn("fingerprint", hex64(col("fingerprint")))


def token_round_trips(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids and decoded text."""
    bpe = ByteBpe.from_rank_file(vocabulary_path(BYTE_VOCABULARY, vocab_dir))
    return bpe.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. Training excludes held-out labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    model = QualityModel.fit(
        documents, QUALITY_HOLDOUT.training_labels(labels, "quality")
    )
    return _predictions(model.score(documents), QUALITY_HOLDOUT, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Training excludes held-out labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    fit = toxicity.fit_toxicity(
        documents, TOXICITY_HOLDOUT.training_labels(labels, "toxic")
    )
    return _predictions(fit.scores, TOXICITY_HOLDOUT, toxicity.THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the counts the base rules use."""
    documents = read_corpus_table(spark, data_dir)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * n_words
    )
    base_failed = (n_words < quality_rules.MIN_WORDS) | is_repetitive
    evaluated = quality_rules.RuleCascade.tuned_for(documents).judge(
        documents, count_cols
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def _predictions(scores: DataFrame, holdout: Holdout, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        holdout.includes().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
