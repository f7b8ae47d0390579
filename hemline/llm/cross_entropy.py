"""Score documents by the cross-entropy difference between a target and a background language model.

Both are bigram models with the same vocabulary and smoothing, each fitted on its full corpus. A
document's score is the difference of their per-token losses, so it is low for text that resembles
the target rather than text that is simply easy to predict (Moore and Lewis, 2010).

The vocabulary size is unbounded, and bigrams are counted for every word in it. For words a and b,
with a discount d and n(a) distinct words following a,

    P(b | a) = (max(c(a, b) - d, 0) + d * n(a) * P(b)) / c(a).

The log probability decomposes into a term for a, a term for b, and a gain that is 0 for unseen
bigrams. A text's loss starts from a baseline that treats every word as unknown, minus the gain of
each known word and observed bigram. Tasks hold the most common gains in memory, up to a limit given
by the settings. The rest stay in a table that grows with the corpus. Distinguishing rare words from
unknown ones requires a join, so unknown-word bigrams are counted and looked up after that join.

There are nearly as many counts and lookups as tokens, so they are packed into one row per hash
bucket for the shuffle. The number of buckets scales with the corpus to keep each bucket small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
)

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.kernels import tallies
from hemline.llm.kernels.bigrams import (
    EDGE,
    FIRST_NUMBER,
    MODELS,
    WORD_ID_BITS,
    UNKNOWN,
    LossTables,
    frequent_pair_keys,
    partial_losses,
    rare_uses,
    word_keys,
)
from hemline.sources.storage import (
    materialise,
    materialise_step,
    scratch_path,
    scratch_scope,
    short_lived_shuffles,
)

_PRIOR_COUNT = 0.5
_TOKENS_WORTH_A_JOIN = 5_000_000
_MAX_JOINS = 4
_BUCKET_TOKENS = 250_000
_BUCKET_TEXT_BYTES = 4 << 20
_OCCURRENCES_TYPE = "array<struct<before bigint, word bigint, after bigint>>"
_LOSSES_SCHEMA = f"n_tokens bigint, target double, background double, rare_keys binary, rare_uses {_OCCURRENCES_TYPE}"
_WORD_COUNTS_SCHEMA = "key bigint, target bigint, background bigint"
_BIGRAM_COUNTS_SCHEMA = (
    "first bigint, second bigint, target bigint, background bigint,"
    " followers_target bigint, followers_background bigint"
)


@dataclass(frozen=True)
class BigramSettings:
    """Vocabulary and smoothing settings shared by both models.

    The vocabulary contains every word that occurs at least ``min_count`` times in either corpus.
    All other words map to a single unknown token. With a ``discount`` of 1, a bigram seen only
    once, possibly in the document being scored, has no gain.

    The two share thresholds affect the query plan but not the scores. Gains of bigrams and words
    that account for at least ``common_share`` of all tokens are sent to every task, so there are at
    most ``1 / common_share`` of each. Tasks resolve those words without a join, along with any word
    that accounts for at least ``own_class_share`` of either corpus.
    """

    min_count: int = 2
    own_class_share: float = 1e-5
    discount: float = 1.0
    common_share: float = 2e-7


@dataclass(frozen=True)
class BigramModelPair:
    """Target and background models: in-memory lookup tables, plus the rare gains and words.

    ``unknown_gains`` holds the gains of bigrams that contain an unknown word.
    """

    tables: LossTables
    rare_gains: DataFrame
    rare_words: DataFrame
    unknown_gains: DataFrame

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        settings: BigramSettings = BigramSettings(),
    ) -> BigramModelPair:
        """Fit a model on each corpus's ``text``. A corpus with no words gives a uniform model."""
        if not 0 < settings.discount <= 1:
            raise ValueError("the discount must be above 0 and at most 1")
        with short_lived_shuffles(background.sparkSession):
            return cls._counted((target, background), settings)

    @classmethod
    def _counted(
        cls, corpora: tuple[DataFrame, DataFrame], settings: BigramSettings
    ) -> BigramModelPair:
        spark = corpora[1].sparkSession
        word_counts = materialise(_count_words(corpora), "counts")
        token_totals = _collect_sums(word_counts, *MODELS)
        common_threshold = float(settings.common_share * token_totals.sum())
        vocabulary = word_counts.where(greatest(*MODELS) >= settings.min_count)
        is_frequent = _meets_min_share(token_totals, settings.own_class_share)
        is_frequent |= _combined_count() >= common_threshold
        frequent_table = vocabulary.where(is_frequent).select("key").toArrow()
        frequent_words = pd.Index(np.sort(frequent_table["key"].to_numpy()))
        rare_words = vocabulary.where(~is_frequent).select("key")

        path = scratch_path(spark, "gains")
        with scratch_scope(spark):
            n_buckets = _n_partitions(token_totals.sum(), _BUCKET_TOKENS)
            pairs = _count_bigrams(
                corpora, frequent_words, rare_words, settings.discount, n_buckets
            )
            unigrams = _unigram_probabilities(vocabulary, frequent_words, token_totals)
            terms = materialise(
                _with_backoff_weights(unigrams, pairs, settings.discount), "terms"
            )
            bigram_gains = materialise(
                _bigram_gains(pairs, terms, settings.discount), "pair-gains"
            )
            per_text, per_token, gains = _gains_over_unknown(terms, bigram_gains)
            gains.write.parquet(path)
        gains = spark.read.schema(gains.schema).parquet(path)

        count = col("count")
        common_gains = gains.where(count >= common_threshold).drop("count").toArrow()
        common_keys = pd.Index(common_gains["key"].to_numpy())
        tables = LossTables(
            frequent_words,
            per_text,
            per_token,
            common_keys,
            _to_model_matrix(common_gains),
        )
        rare_gains = gains.where(count < common_threshold).drop("count")
        return cls(
            tables, rare_gains, rare_words, gains.where(count.isNull()).drop("count")
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, both losses in nats per token, and ``loss_difference``.

        A lower difference means the text is closer to the target. Null texts and texts with no
        words get 0 for every metric. Rows with the same id, including a null id, are scored as one
        document. Other columns are ignored.
        """
        losses = apply_kernel(
            text_or_empty(), partial(partial_losses, self.tables), _LOSSES_SCHEMA
        )
        with_losses = documents.select("doc_id", losses.alias("losses"))
        row_id = monotonically_increasing_id().alias("row")
        scored = materialise(with_losses.select("doc_id", row_id, "losses.*"), "losses")
        with short_lived_shuffles(documents.sparkSession):
            corrections = self._unknown_refunds(scored).unionByName(
                self._rare_refunds(scored)
            )
        n_tokens = F.sum("n_tokens")
        return (
            scored.drop("row", "rare_keys", "rare_uses")
            .unionByName(corrections, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                n_tokens.alias("n_tokens"),
                *(
                    (F.sum(m) / greatest(n_tokens, lit(1))).alias(f"{m}_loss")
                    for m in MODELS
                ),
            )
            .withColumn("loss_difference", col("target_loss") - col("background_loss"))
        )

    def _unknown_refunds(self, scored: DataFrame) -> DataFrame:
        """Compute each document's loss corrections for bigrams that contain an unknown word."""
        unknown = lit(UNKNOWN)
        keys = array(
            _pair_key(col("before"), unknown), _pair_key(unknown, col("after"))
        )
        corrections = (
            scored.select("doc_id", inline("rare_uses"))
            .join(
                self.rare_words.hint("shuffle_hash"), col("word") == col("key"), "anti"
            )
            .select("doc_id", explode(keys).alias("key"))
            .join(self.unknown_gains.hint("shuffle_hash"), "key")
            .groupBy("doc_id")
            .agg(*((-F.sum(m)).alias(m) for m in MODELS))
        )
        return materialise(corrections, "unknown-refunds")

    def _rare_refunds(self, scored: DataFrame) -> DataFrame:
        """Compute the loss corrections from ``rare_gains``, as a few rows per document.

        For a large corpus, keys are joined one partition at a time, so only that partition's
        shuffle data is on disk.
        """
        (n_tokens,) = _collect_sums(scored, "n_tokens")
        n_joins = min(_MAX_JOINS, _n_partitions(n_tokens, _TOKENS_WORTH_A_JOIN))
        n_buckets = _n_partitions(
            (n_tokens + self.rare_gains.count()) / n_joins, _BUCKET_TOKENS
        )

        def compute_corrections(partition: int) -> DataFrame:
            gains = self.rare_gains.where(pmod("key", n_joins) == partition).mapInArrow(
                partial(tallies.packed_gains, n_buckets), _packed_schema("key", *MODELS)
            )
            lookups = scored.select("row", "rare_keys").mapInArrow(
                partial(tallies.packed_lookups, partition, n_joins, n_buckets),
                _packed_schema("key", "row"),
            )
            return (
                gains.unionByName(lookups, allowMissingColumns=True)
                .withColumn("is_lookup", col("row").isNotNull())
                .repartition("bucket")
                .sortWithinPartitions("bucket", "is_lookup")
                .mapInArrow(
                    partial(tallies.found_gains, n_buckets),
                    _packed_schema("row", *MODELS),
                )
                .groupBy("bucket")
                .applyInArrow(
                    tallies.refunds_by_row, "row long, target double, background double"
                )
            )

        corrections = (
            materialise(compute_corrections(i), "refunds") for i in range(n_joins)
        )
        doc_ids = scored.select("row", "doc_id").hint("shuffle_hash")
        return reduce(DataFrame.union, corrections).join(doc_ids, "row").drop("row")


def _n_partitions(size: float, partition_size: int) -> int:
    return max(1, math.ceil(size / partition_size))


def _packed_schema(*columns: str) -> str:
    return ", ".join(["bucket bigint", *(f"{name} binary" for name in columns)])


def _group_by_bucket(
    corpora: Iterable[DataFrame], key_fn: Callable, n_buckets: int
) -> GroupedData:
    """Group both corpora's partial key counts by bucket, tagged with their ``model`` index."""
    count_keys = partial(tallies.count_keys, key_fn, n_buckets)
    target, background = (
        corpus.select(text_or_empty().alias("text"))
        .mapInArrow(count_keys, _packed_schema("key", "count"))
        .withColumn("model", lit(model_index))
        for model_index, corpus in enumerate(corpora)
    )
    return target.union(background).groupBy("bucket")


def _count_words(corpora: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Count the occurrences of each word ``key`` in the ``target`` and ``background`` corpora."""
    sizes = (
        corpus.select(octet_length(text_or_empty()).alias("size")) for corpus in corpora
    )
    (n_bytes,) = _collect_sums(reduce(DataFrame.union, sizes), "size")
    buckets = _group_by_bucket(
        corpora, word_keys, _n_partitions(n_bytes, _BUCKET_TEXT_BYTES)
    )
    return buckets.applyInArrow(tallies.word_counts, _WORD_COUNTS_SCHEMA)


def _union_model_counts(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the per-model tables, renaming each ``count`` column after its model."""
    target, background = (
        df.withColumnRenamed("count", m) for m, df in zip(MODELS, tables)
    )
    return target.unionByName(background, allowMissingColumns=True).fillna(0)


def _model_count_sums() -> list[Column]:
    return [F.sum(model).alias(model) for model in MODELS]


def _combined_count() -> Column:
    return (col("target") + col("background")).alias("count")


def _collect_sums(df: DataFrame, *values: str | Column) -> np.ndarray:
    return np.array([total or 0 for total in df.agg(*map(F.sum, values)).first()])


def _to_model_matrix(table: pa.Table) -> np.ndarray:
    return np.stack([table[model].to_numpy() for model in MODELS])


def _meets_min_share(token_totals: np.ndarray, share: float) -> Column:
    in_target, in_background = (
        col(m) >= float(share * n) for m, n in zip(MODELS, token_totals)
    )
    return in_target | in_background


def _pair_key(first: Column, second: Column) -> Column:
    """Build the bigram key for two word ids, matching the key computed by the kernels."""
    bits = first.cast("bigint")
    high = shiftleft(bits, WORD_ID_BITS)
    low = shiftrightunsigned(bits, 64 - WORD_ID_BITS)
    return high.bitwiseOR(low).bitwiseXOR(second).bitwiseAND(2**63 - 1)


def _count_bigrams(
    corpora: tuple[DataFrame, DataFrame],
    frequent_words: pd.Index,
    rare_words: DataFrame,
    discount: float,
    n_buckets: int,
) -> DataFrame:
    """Count each (``first``, ``second``) bigram and the distinct ``followers``, per model.

    Bigrams whose counts are discounted to zero only affect the totals of their first word, so they
    are aggregated into rows with a null ``second``. Bigrams with and without a rare word are
    counted and materialised sequentially, so their shuffle files are not on disk at the same time.
    """

    def aggregate_rare() -> DataFrame:
        pairs = _count_rare_bigrams(corpora, frequent_words, rare_words)
        second = when(greatest(*MODELS) > discount, col("second")).alias("second")
        followers = (
            count_if(col(model) > 0).alias(f"followers_{model}") for model in MODELS
        )
        return pairs.groupBy("first", second).agg(*_model_count_sums(), *followers)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return tallies.aggregate_bigram_counts(discount, bucket)

    buckets = _group_by_bucket(
        corpora, partial(frequent_pair_keys, frequent_words), n_buckets
    )
    frequent = materialise(
        buckets.applyInArrow(aggregate_bucket, _BIGRAM_COUNTS_SCHEMA), "pairs"
    )
    return frequent.unionByName(
        materialise_step(frequent.sparkSession, aggregate_rare, "pairs")
    )


def _count_rare_bigrams(
    corpora: tuple[DataFrame, DataFrame],
    frequent_words: pd.Index,
    rare_words: DataFrame,
) -> DataFrame:
    """Count each bigram that contains a rare or unknown word, per model."""

    def resolve_word_ids(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(
            rare_words.hint("shuffle_hash"), col(column) == col("key"), "left"
        )
        return joined.withColumn(column, coalesce("key", lit(UNKNOWN))).drop("key")

    occurrences_col = apply_kernel(
        text_or_empty(), partial(rare_uses, frequent_words), _OCCURRENCES_TYPE
    ).alias("uses")
    count = lit(1).alias("count")
    occurrences = _union_model_counts(
        df.select(occurrences_col).select(inline("uses"), count) for df in corpora
    )
    occurrences = materialise(resolve_word_ids(occurrences, "word"), "rare-uses")
    left_bigrams = occurrences.selectExpr("before AS first", "word AS second", *MODELS)
    right_bigrams = occurrences.selectExpr("word AS first", "after AS second", *MODELS)
    return (
        resolve_word_ids(left_bigrams.where("first < 0"), "first")
        .unionByName(left_bigrams.where("first >= 0"))
        .unionByName(right_bigrams.where(col("second") >= FIRST_NUMBER))
        .groupBy("first", "second")
        .agg(*_model_count_sums())
    )


def _unigram_probabilities(
    vocabulary: DataFrame, frequent_words: pd.Index, token_totals: np.ndarray
) -> DataFrame:
    """Compute each ``word`` id's probability per model. Only known words have a ``key``."""
    spark = vocabulary.sparkSession
    n_known, *known_totals = _collect_sums(vocabulary, lit(1), *MODELS)
    ids = np.arange(len(frequent_words)) + FIRST_NUMBER
    id_lookup = spark.createDataFrame(
        pa.table({"key": frequent_words.to_numpy(), "word": ids})
    )
    counts = {
        m: [n_unknown, 0] for m, n_unknown in zip(MODELS, token_totals - known_totals)
    }
    special_tokens = spark.createDataFrame(
        pa.table({"word": [UNKNOWN, EDGE], **counts})
    )
    probabilities = (
        ((col(model) + _PRIOR_COUNT) / total).alias(f"chance_{model}")
        for model, total in zip(
            MODELS, (token_totals + _PRIOR_COUNT * (n_known + 1)).tolist()
        )
    )
    return (
        vocabulary.join(broadcast(id_lookup), "key", "left")
        .withColumn("word", coalesce("word", "key"))
        .unionByName(special_tokens, allowMissingColumns=True)
        .select("word", "key", _combined_count(), *probabilities)
    )


def _with_backoff_weights(
    words: DataFrame, pairs: DataFrame, discount: float
) -> DataFrame:
    """Add each word's context count (``starts``), discounted mass (``spared``) and log backoff.

    ``backoff`` is 0 for a word that never starts a bigram, which falls back to the unigram model.
    """
    discount_mass = (
        (discount * F.sum(f"followers_{m}")).alias(f"spared_{m}") for m in MODELS
    )
    contexts = pairs.groupBy(col("first").alias("word")).agg(
        *_model_count_sums(), *discount_mass
    )
    backoff = {
        f"backoff_{model}": coalesce(log(try_divide(f"spared_{model}", model)), lit(0))
        for model in MODELS
    }
    return (
        words.join(contexts.hint("shuffle_hash"), "word", "left")
        .withColumns({**backoff, "starts": coalesce(_combined_count(), lit(0))})
        .drop(*MODELS)
    )


def _bigram_gains(pairs: DataFrame, terms: DataFrame, discount: float) -> DataFrame:
    """Compute the log-probability gain over backoff for bigrams with a gain in either model."""

    def term_lookup(position: str, term: str) -> DataFrame:
        expressions = (f"{term}_{model} AS {position}_{model}" for model in MODELS)
        return terms.selectExpr(f"word AS {position}", *expressions).hint(
            "shuffle_hash"
        )

    def gain_column(model: str) -> Column:
        discounted = col(model) - discount
        backoff_count = col(f"first_{model}") * col(f"second_{model}")
        return (
            when(discounted > 0, log1p(discounted / backoff_count))
            .otherwise(0)
            .alias(model)
        )

    return (
        pairs.join(term_lookup("first", "spared"), "first")
        .join(term_lookup("second", "chance"), "second")
        .select("first", "second", _combined_count(), *map(gain_column, MODELS))
    )


def _gains_over_unknown(
    terms: DataFrame, bigram_gains: DataFrame
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Return the all-unknown baseline log probability per text and per token, and each key's gain.

    A word's gain includes both its unigram probability and its backoff weight as the context of the
    next word. Its end-of-text bigram cancels the latter. Keys that are looked up only after the
    vocabulary join have a null ``count``, since tasks do not need them in memory.
    """
    word, first, second = map(col, ("word", "first", "second"))
    base_terms = ((UNKNOWN, "chance"), (UNKNOWN, "backoff"), (EDGE, "backoff"))
    unknown_prob, unknown_backoff, start_backoff = _collect_sums(
        terms.where(word.isin(UNKNOWN, EDGE)),
        *(
            when(word == word_id, col(f"{term}_{m}"))
            for word_id, term in base_terms
            for m in MODELS
        ),
    ).reshape(len(base_terms), -1)
    to_unknown = bigram_gains.where(second == UNKNOWN).select(
        first.alias("word"), *MODELS
    )
    unknown_gain = _collect_sums(to_unknown.where(word == UNKNOWN), *MODELS)
    per_token = np.log(unknown_prob) + unknown_backoff + unknown_gain

    def select_gains(
        df: DataFrame, key: Column, count: Column, template: str, baseline: np.ndarray
    ) -> DataFrame:
        gains = (
            (expr(template.format(m)) - b).alias(m)
            for m, b in zip(MODELS, baseline.tolist())
        )
        return df.select(key.alias("key"), count.cast("bigint").alias("count"), *gains)

    vocabulary = terms.where("key IS NOT NULL")
    count = col("count")
    before_unknown = terms.select("word").join(to_unknown, "word", "left").fillna(0)
    count_if_known = when(first != UNKNOWN, count).alias("count")
    gain_tables = (
        select_gains(
            vocabulary, col("key"), count, "ln(chance_{0}) + backoff_{0}", per_token
        ),
        select_gains(
            vocabulary,
            _pair_key(word, lit(EDGE)),
            count - col("starts"),
            "-backoff_{}",
            -unknown_backoff,
        ),
        select_gains(
            before_unknown, _pair_key(word, lit(UNKNOWN)), lit(None), "{}", unknown_gain
        ),
        bigram_gains.where(second != UNKNOWN).select(
            _pair_key(first, second).alias("key"), count_if_known, *MODELS
        ),
    )
    gains = reduce(DataFrame.unionByName, gain_tables).where(
        "target != 0 OR background != 0"
    )
    return start_backoff - unknown_backoff, per_token, gains
