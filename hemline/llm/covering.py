"""Hamming-distance similarity join on 64-bit fingerprints using the anchor points algorithm.

If two fingerprints differ in at most d bits, one of their 32-bit halves differs in at most d // 2.
Anchors are the codewords of a Hamming code: the 32-bit values whose set-bit positions XOR to 0.
The code has covering radius 1, so every half has a *home anchor* at most one bit away. Each half
also *probes* every anchor within 1 + d // 2 bits, which includes the home anchor of every half
within d // 2 bits. There are therefore no false negatives.

There are 2 ** 27 anchors per half, and at d = 3 a fingerprint probes at most 34. The algorithm is
from Afrati et al., "Fuzzy Joins Using MapReduce" (2012).
"""

from __future__ import annotations

import json
import operator
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from hemline.llm.components import EDGE_SCHEMA
from hemline.llm.kernels.links import link_tiles
from hemline.operators.skew import max_group_rows, skew_safe_join
from hemline.sources.storage import materialise

MAX_DISTANCE = 7

_HALF_BITS = 32
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_TILE_SIZE = 1_024


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values in the same near-duplicate cluster.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    Skewed anchors are split into tiles of home and probe fingerprints, distributed across tasks.
    Each tile emits fewer edges than it has members, regardless of how many pairs match.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be 0 to {MAX_DISTANCE} bits")
    # Repartition first: rows are so small that an input split has too many to explode in one task.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = assign_anchors(
        fingerprints.repartition(n_partitions, "fingerprint"), max_distance
    )
    counts = materialise(
        probes.groupBy("anchor")
        .agg(count_if("resides").alias("n_residents"), count("*").alias("count"))
        .where("n_residents > 0 AND count > 1"),
        "anchors",
    )
    candidates = skew_safe_join(
        probes, counts.hint("shuffle_hash"), "anchor", "inner", sizes=counts
    )
    tiles = _assign_tiles(candidates, min(_TILE_SIZE, max_group_rows(fingerprints)))
    return tiles.mapInArrow(partial(link_tiles, max_distance), EDGE_SCHEMA)


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and probed ``anchor``; ``resides`` flags home anchors."""
    low_mask = (1 << _HALF_BITS) - 1
    halves = array(
        F.col("fingerprint").bitwiseAND(low_mask),
        # Tag the upper half with an extra bit so the two halves' anchors cannot collide.
        shiftrightunsigned("fingerprint", _HALF_BITS).bitwiseOR(1 << _HALF_BITS),
    )
    mask_table = _flip_masks_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    flip_masks = from_json(lit(json.dumps(mask_table)), "array<array<bigint>>")
    half = F.col("half")
    return (
        fingerprints.select("fingerprint", explode(halves).alias("half"))
        .select("*", posexplode(get(flip_masks, _syndrome(half))).alias("rank", "flip"))
        .select(
            half.bitwiseXOR(F.col("flip")).alias("anchor"),
            "fingerprint",
            (F.col("rank") == 0).alias("resides"),
        )
    )


def _syndrome(half: Column) -> Column:
    """Compute the Hamming syndrome of a 32-bit half: the XOR of its set-bit positions."""

    def compute_parity_bit(bit: int) -> Column:
        mask = sum(
            1 << position for position in range(_HALF_BITS) if position >> bit & 1
        )
        return shiftleft(bit_count(half.bitwiseAND(mask)).bitwiseAND(1), bit)

    return reduce(operator.add, map(compute_parity_bit, range(_CHECK_BITS)))


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks reaching an anchor within ``radius``, nearest first."""
    masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), n_bits):
            masks[reduce(operator.xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return masks


def _assign_tiles(candidates: DataFrame, tile_size: int) -> DataFrame:
    """Split each anchor's candidates into a grid of tiles.

    Home fingerprints (``residents``) are replicated across one row, and probe fingerprints
    (``visitors``) down one column.
    """
    fingerprint = F.col("fingerprint")
    n_rows = ceil(F.col("n_residents") / tile_size)
    n_cols = ceil(F.col("count") / tile_size)

    def make_entry(row: Column, col: Column, is_home: bool) -> Column:
        return struct(row.alias("row"), col.alias("col"), lit(is_home).alias("at_home"))

    def bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64(fingerprint), n_buckets) + 1

    probe_tiles = transform(
        sequence(lit(1), n_rows), lambda i: make_entry(i, bucket(n_cols), False)
    )
    home_tiles = transform(
        sequence(lit(1), n_cols), lambda j: make_entry(bucket(n_rows), j, True)
    )
    tiles = when(F.col("resides"), concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    return (
        candidates.select("anchor", fingerprint, inline(tiles))
        .groupBy("anchor", "row", "col")
        .agg(
            collect_list(when(F.col("at_home"), fingerprint)).alias("residents"),
            collect_list(when(~F.col("at_home"), fingerprint)).alias("visitors"),
        )
        .select("residents", "visitors")
    )
