"""Allow or block URLs by host and path rules, using a sort-merge range join.

Each address is keyed by its reversed host and its path, as in ``org.example#/en/1``. All keys
prefixed by a rule's key form one interval, and any two such intervals are nested or disjoint. A
sweep line over rules and addresses in key order pushes a rule at the start of its interval and pops
it at the end, so the top of the stack is the longest prefix match for each address.

Neither side is broadcast, and the sweep is partitioned by key range rather than by host, so it
tolerates arbitrary host skew in both pages and rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
)

from hemline.llm.ranges import KeyRanges
from hemline.operators.skew import skew_safe_join
from hemline.sources.storage import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so it sorts after every possible suffix of a key.
_UPPER_BOUND_SENTINEL = b"\xff"
_SPLIT_POINT_BYTES = 256
_PUSH, _LOOK, _POP = 1, 0, -1


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the one with the
    longer host, then block over allow. Unmatched rows get a null ``rule`` and verdict ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved,
    and existing columns with the output names are replaced. Rules with a null host or an unknown
    verdict are ignored, and a null path matches every path.
    """
    url = col("url").cast("string")
    parsed = (
        pages.drop("host", "path", "rule", "verdict")
        .select(
            struct("*").alias("page"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        .withColumn("address", concat("host", "path"))
    )
    addresses = materialise(
        parsed.groupBy("address", "host", "path").count(), "addresses"
    )
    intervals = materialise(_build_rule_intervals(rules), "url-rules")
    matches = _match_innermost_rules(_build_probes(addresses, intervals), intervals)
    best_matches = materialise(
        matches.groupBy("address").agg(F.max("rule").alias("rule")), "verdicts"
    )
    return skew_safe_join(
        parsed, best_matches, "address", "left", sizes=addresses
    ).select(
        "page.*",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _sort_key(reversed_labels: Column, path: Column) -> Column:
    return concat(array_join(reversed_labels, "."), lit("#"), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build each distinct rule's ``low`` and ``high`` key bounds and a ``rule`` ranking struct."""
    host = col("host").cast("string")
    path = coalesce(col("path").cast("string"), lit(""))
    distinct_rules = (
        rules.where(host.isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(_lower_ascii(host).alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    name = concat(host, path)
    labels = _reversed_labels(host)
    rule = struct(
        length(name).alias("length"),
        length(host).alias("host_length"),
        name.alias("name"),
        "verdict",
    )
    return distinct_rules.select(
        _sort_key(labels, path).alias("low"),
        concat(_sort_key(labels, path), lit(_UPPER_BOUND_SENTINEL)).alias("high"),
        size(labels).alias("n_labels"),
        rule.alias("rule"),
    )


def _build_probes(addresses: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build a lookup key for each address at every domain depth used by a rule's host."""
    depths = lit(intervals.agg(collect_set("n_labels")).first()[0]).cast("array<int>")
    return (
        addresses.withColumn("labels", _reversed_labels(col("host")))
        .withColumn("depth", explode(depths))
        .where(col("depth") <= size("labels"))
        .select(
            "address",
            _sort_key(F.slice("labels", 1, "depth"), col("path")).alias("key"),
        )
    )


def _match_innermost_rules(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the rule with the innermost interval containing each probe, if any.

    A rule's push event is replicated to every range its interval overlaps, so ranges can be swept
    independently. The running sum of pushes and pops is the stack height, and the top of the stack
    is the rule most recently pushed at that height.
    """
    keys = probes.select("key").union(intervals.select("low"))
    ranges = KeyRanges.balancing(keys, substring("key", 1, _SPLIT_POINT_BYTES))
    first_range = ranges.index_of(col("low"))
    last_range = ranges.index_of(col("high"))

    def to_events(
        df: DataFrame, range_id: Column, key: str, step: int, *payload: str
    ) -> DataFrame:
        return df.select(
            range_id.alias("range"),
            col(key).alias("key"),
            lit(step).alias("step"),
            *payload,
        )

    pushes = to_events(
        intervals, explode(sequence(first_range, last_range)), "low", _PUSH, "rule"
    )
    lookups = to_events(probes, ranges.index_of(col("key")), "key", _LOOK, "address")
    pops = to_events(intervals, last_range, "high", _POP)
    running_window = Window.orderBy("key", desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    top_rule = last("rule", ignorenulls=True).over(
        running_window.partitionBy("range", "height")
    )
    return (
        pushes.unionByName(lookups, allowMissingColumns=True)
        .unionByName(pops, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window.partitionBy("range")))
        .where(col("height") > 0)
        .select("address", top_rule.alias("rule"))
        .where(col("address").isNotNull())
    )
