"""Near-duplicate clustering and deduplication with SimHash.

Documents share an edge if their fingerprints are within a small Hamming distance, and each
connected component is a cluster. Fingerprints are deduplicated before the search, so exact
duplicates add nothing to its cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.components import connected_components
from hemline.llm.covering import find_near_duplicate_edges
from hemline.llm.kernels.links import simhashes
from hemline.operators.skew import skew_safe_join
from hemline.sources.storage import materialise


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    max_distance: int = 3


def simhash(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the SimHash fingerprint of a text, lowercasing A-Z and splitting on ASCII whitespace.

    Each bit is a majority vote over the XXH64 hashes of all shingles, including repeats, with ties
    set to 0. Text shorter than a shingle is one shingle. Null text or text with no words gives 0.
    """
    kernel = partial(simhashes, settings.shingle_words)
    return apply_kernel(coalesce(text, lit("")), kernel, "bigint")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the cluster.

    There is one row per input row, even for null or duplicate ids. Clustering uses only the text,
    and a cluster with only null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = materialise(
        documents.select(
            "doc_id", simhash(text_or_empty(), settings).alias("fingerprint")
        ),
        "prints",
    )
    members = _cluster_fingerprints(fingerprints, col("doc_id"), settings)
    clusters = materialise(
        members.groupBy("root").agg(
            F.min("first").alias("component_id"), count("*").alias("count")
        ),
        "groups",
    )
    assignments = skew_safe_join(
        members, clusters.drop("count"), "root", "inner", sizes=clusters
    )
    return skew_safe_join(
        fingerprints, assignments, "fingerprint", "inner", sizes=members
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each cluster, preserving all columns.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary one of the tied
    rows is kept.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("digest"),
    ).alias("identity")
    fingerprints = documents.select(
        row_key, simhash(text_or_empty(), settings).alias("fingerprint")
    )
    members = _cluster_fingerprints(fingerprints, col("identity"), settings)
    representatives = members.groupBy("root").agg(F.min("first").alias("identity"))
    # Match the other side's key type exactly, so the join adds no cast that reshuffles the texts.
    join_key = row_key.cast(representatives.schema["identity"].dataType).alias(
        "identity"
    )
    return (
        documents.select(join_key, struct("*").alias("row"))
        .dropDuplicates(["identity"])
        .join(representatives.hint("shuffle_hash"), "identity", "left_semi")
        .select("row.*")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: Column, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct fingerprint's ``count``, minimum id (``first``) and cluster ``root``."""
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("count")
        ),
        "distinct-prints",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), settings.max_distance)
    )
    clustered = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialise(
        clustered.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
