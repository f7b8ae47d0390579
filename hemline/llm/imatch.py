"""I-Match fingerprints: hashes of a document's informative terms.

Very common terms carry little information, and very rare ones are mostly names and typos. The terms
in between form the lexicon. A document's first signature is the hash of its sorted distinct lexicon
terms, so it is unaffected by term order, case or changes to other terms. Additional signatures use
random subsets of the lexicon and are unaffected by changes to terms outside their subset. Sparser
subsets tolerate larger edits.

Based on Chowdhury et al. (2002), with the lexicon randomisation of Kolcz et al. (2004).
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hemline.llm.columns import hex64, text_or_empty
from hemline.operators.skew import skew_safe_join
from hemline.sources.storage import materialise

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_MAX_BROADCAST_TERMS = 1_000_000


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for selecting the lexicon and the subsets of it to hash.

    A term's IDF is ``ln(documents / documents with the term)``. The default range keeps terms that
    occur in 0.012% to 37% of documents. In addition to the full lexicon, ``subsets_per_share``
    subsets are drawn at each sampling rate: 1/2, 1/4, and so on for ``halvings`` levels.
    """

    min_idf: float = 1.0
    max_idf: float = 9.0
    min_documents: int = 2
    min_terms: int = 5
    halvings: int = 9
    subsets_per_share: int = 6
    seed: int = 42

    def subsets(self) -> list[tuple[int, int]]:
        """Return a ``(mask, value)`` per subset, selecting terms where ``hash & mask == value``."""
        rng, subsets = random.Random(self.seed), [(0, 0)]
        for n_bits in range(1, self.halvings + 1):
            for _ in range(self.subsets_per_share):
                mask = sum(1 << bit for bit in rng.sample(range(63), n_bits))
                subsets.append((mask, mask & rng.getrandbits(63)))
        return subsets


def build_lexicon(
    documents: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Return each hashed ``term`` in the IDF range, with its document frequency as ``count``.

    Terms are lower-cased runs of letters and digits. Every row counts as a document.
    """
    counts = (
        documents.select(explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(documents.count() / col("count"))
    in_idf_range = idf.between(settings.min_idf, settings.max_idf)
    has_min_documents = col("count") >= settings.min_documents
    return materialise(counts.where(in_idf_range & has_min_documents), "lexicon")


def with_signatures(
    documents: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = ("doc_id",),
    settings: IMatchSettings = IMatchSettings(),
) -> DataFrame:
    """Replace ``text`` with ``signatures``: one per subset, null if the text has no term in it.

    Texts with fewer than ``min_terms`` lexicon terms, including null and empty texts, use the hash
    of the full text for every signature, so they match only exact duplicates.

    Rows are deduplicated on the ``by`` columns and the text, treating nulls as equal. Other columns
    pass through, but an existing ``signatures`` column is replaced. Input already partitioned on a
    subset of ``by`` is not shuffled again, provided the lexicon can be broadcast.
    """
    keys = [f"key_{index}" for index in range(len(by))]
    tokenised = documents.drop("signatures").select(
        *(col(name).alias(key) for name, key in zip(by, keys)),
        xxhash64(text_or_empty()).alias("digest"),
        struct("*").alias("row"),
        _distinct_terms().alias("terms"),
    )
    tokenised = tokenised.withColumn("row", col("row").dropFields("text"))
    # Select the grouping keys directly so Spark knows the result is still partitioned on them.
    passthrough = {
        name: col("row")[name] for name in tokenised.schema["row"].dataType.names
    }
    passthrough.update(zip(by, map(col, keys)))
    # Keep the first term even if it is not in the lexicon, since its row holds the other columns.
    is_first = coalesce("position", lit(0)) == 0
    occurrences = tokenised.select(
        *keys, "digest", "row", posexplode_outer("terms").alias("position", "term")
    ).withColumn("row", when(is_first, col("row")))
    return (
        _join_lexicon(occurrences, lexicon)
        .where(is_first | col("known").isNotNull())
        .groupBy(*keys, "digest")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            sort_array(collect_set("known")).alias("terms"),
        )
        .withColumn(
            "signatures", _compute_signatures(col("terms"), col("digest"), settings)
        )
        .select(
            *(column.alias(name) for name, column in passthrough.items()), "signatures"
        )
    )


def signature_similarity(
    signatures: Column, other: Column, settings: IMatchSettings = IMatchSettings()
) -> Column:
    """Compute the weighted fraction of matching signatures, skipping subsets where both are null.

    Each subset is weighted by the inverse of its sampling rate, since each sampled term represents
    that many lexicon terms. The result approximates the texts' term overlap from below.
    """
    weights = lit([2.0 ** mask.bit_count() for mask, _ in settings.subsets()])

    def sum_weights(predicate: Callable[[Column, Column], Column]) -> Column:
        selected_weights = zip_with(
            zip_with(signatures, other, predicate), weights, when
        )
        return aggregate(
            array_compact(selected_weights), lit(0.0), lambda acc, x: acc + x
        )

    return sum_weights(lambda a, b: a == b) / sum_weights(
        lambda a, b: a.isNotNull() | b.isNotNull()
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as hyphen-separated hex. Null signatures become empty strings."""
    return array_join(transform(signatures, hex64), "-", "")


def _distinct_terms() -> Column:
    terms = regexp_extract_all(lower(text_or_empty()), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _join_lexicon(occurrences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``known`` column holding the term if it is in the lexicon, or null otherwise."""
    known_terms = lexicon.select("term", col("term").alias("known"))
    if lexicon.count() <= _MAX_BROADCAST_TERMS:
        return occurrences.join(broadcast(known_terms), "term", "left")
    return skew_safe_join(occurrences, known_terms, "term", "left")


def _compute_signatures(
    terms: Column, digest: Column, settings: IMatchSettings
) -> Column:
    subsets = settings.subsets()
    masks, values = (lit(list(bits)).cast("array<bigint>") for bits in zip(*subsets))
    term_subsets = zip_with(
        masks,
        values,
        lambda mask, value: F.filter(terms, lambda t: t.bitwiseAND(mask) == value),
    )
    hashes = transform(
        term_subsets, lambda subset: when(size(subset) > 0, xxhash64(subset))
    )
    has_min_terms = size(terms) >= max(settings.min_terms, 1)
    return when(has_min_terms, hashes).otherwise(array_repeat(digest, len(subsets)))
