"""Incremental secret scanning across all versions of all texts.

Texts are content-addressed by SHA-256. A ledger records which rule versions have scanned each blob,
along with their findings. A run scans only the (blob, rule version) pairs missing from the ledger,
so duplicates, unchanged files and unchanged rules never trigger a rescan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from hemline.llm.columns import text_or_empty
from hemline.operators.skew import skew_safe_join
from hemline.sources.storage import exists, materialise

_LEDGER_SCHEMA = (
    "blob_id binary, versions array<string>, "
    "findings array<struct<version: string, start: bigint, end: bigint, secret_start: bigint>>"
)
_MAX_BROADCAST_BLOBS = 500_000


@dataclass(frozen=True)
class SecretRule:
    """A Java regex, which must not match the empty string, and the secret's capture group.

    The group must end where the match ends. Matches are leftmost and non-overlapping. Those whose
    secret has fewer than ``min_length`` characters are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Bearer\x20++([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A Parquet directory that tracks completed scans. It stores offsets, never the secrets.

    Each row records both that a blob was scanned and its findings, so rows from an interrupted run
    are still valid and duplicate writes are harmless.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("a secret scan needs at least one rule")
        self._spark = spark
        self._folder = folder
        self._rules = tuple(dict.fromkeys(rules))

    def scan(self, texts: DataFrame) -> DataFrame:
        """Update the ledger and add ``findings`` to every row of a DataFrame with ``text``.

        Other columns, such as a path or revision, pass through, including nulls and duplicate rows.
        An existing ``findings`` column is replaced. Each finding has a ``kind``, the ``start`` and
        ``end`` of the match, and the ``secret_start`` within it. Offsets are zero-based code point
        positions with exclusive ends. Findings are sorted by start, then by rule order. Null, empty
        or secret-free text gets an empty array.
        """
        return self._scanned(texts.drop("findings")).select("row.*", "findings")

    def redact(self, texts: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Scan the rows and replace each contiguous span of secrets with one ``placeholder``.

        If there is an ``n_chars`` column, it is recomputed for redacted rows.
        """
        row, findings = col("row"), col("findings")
        masked_row = row.withField("text", col("masked"))
        if "n_chars" in texts.columns:
            length = F.length("masked").cast(texts.schema["n_chars"].dataType)
            masked_row = masked_row.withField("n_chars", length)
        return (
            self._scanned(texts)
            .withColumn(
                "masked",
                when(size(findings) > 0, _redact(row.text, findings, placeholder)),
            )
            .select(when(isnull("masked"), row).otherwise(masked_row).alias("row"))
            .select("row.*")
        )

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the rule ``versions`` that were applied."""
        if not exists(self._spark, self._folder):
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def _scanned(self, texts: DataFrame) -> DataFrame:
        """Update the ledger and return each input row as a ``row`` struct with its ``findings``."""
        keyed_rows = texts.select(struct("*").alias("row"), _blob_id().alias("blob_id"))
        blob_counts = materialise(keyed_rows.groupBy("blob_id").count(), "blobs")
        self._record(texts, materialise(self._unseen(blob_counts), "unseen-blobs"))
        blob_findings = materialise(self._findings(), "findings")
        empty_findings = array().cast(blob_findings.schema["findings"].dataType)
        return skew_safe_join(
            keyed_rows, blob_findings, "blob_id", "left", blob_counts
        ).select("row", coalesce("findings", empty_findings).alias("findings"))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs not yet scanned by every rule, with the missing rule ``versions``."""
        seen = (
            self.entries()
            .groupBy("blob_id")
            .agg(collect_list("versions").alias("seen"))
        )
        missing_versions = array_except(self._versions(), flatten("seen"))
        return (
            blobs.join(seen, "blob_id", "left")
            .select(
                "blob_id",
                coalesce(missing_versions, self._versions()).alias("versions"),
            )
            .where(size("versions") > 0)
        )

    def _record(self, texts: DataFrame, unseen: DataFrame) -> None:
        """Scan each unseen blob once and append the results to the ledger.

        On small incremental runs, a broadcast semi-join drops all other texts before the shuffle.
        """
        n_unseen = unseen.count()
        if not n_unseen:
            return
        candidates = texts.select(
            _blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        if n_unseen <= _MAX_BROADCAST_BLOBS and exists(self._spark, self._folder):
            candidates = candidates.join(
                broadcast(unseen.select("blob_id")), "blob_id", "left_semi"
            )
        blobs = candidates.dropDuplicates(["blob_id"]).join(
            unseen.hint("shuffle_hash"), "blob_id"
        )
        _scan_blobs(blobs, self._rules).write.mode("append").parquet(self._folder)

    def _findings(self) -> DataFrame:
        """Return the sorted findings of the current rules for each blob that has any."""
        kinds = lit([rule.kind for rule in self._rules])

        def resolve_kind(finding: Column) -> Column:
            return finding.withField("kind", get(kinds, finding.rule - 1)).dropFields(
                "rule"
            )

        sorted_findings = sort_array(
            collect_set(struct("start", "rule", "end", "secret_start"))
        )
        return (
            self.entries()
            .select("blob_id", inline("findings"))
            .withColumn(
                "rule", array_position(self._versions(), col("version")).cast("int")
            )
            .where(col("rule") > 0)
            .groupBy("blob_id")
            .agg(transform(sorted_findings, resolve_kind).alias("findings"))
        )


def _redact(text: Column, findings: Column, placeholder: str) -> Column:
    """Join the non-secret segments of ``text`` with ``placeholder``.

    With starts and ends sorted independently, a gap between secrets exists exactly where end n
    precedes start n + 1. This avoids a stateful pass to merge overlapping intervals.
    """

    def redact_chars(chars: Column) -> Column:
        gap_starts = array_prepend(sort_array(findings.end), lit(0).cast("bigint"))
        gap_ends = array_append(
            sort_array(findings.secret_start), F.length(text).cast("bigint")
        )
        gaps = F.filter(
            arrays_zip(gap_starts.alias("low"), gap_ends.alias("high")),
            lambda gap, index: (gap.low < gap.high)
            | (index == 0)
            | (index == size(findings)),
        )
        segments = transform(
            gaps,
            lambda gap: array_join(F.slice(chars, gap.low + 1, gap.high - gap.low), ""),
        )
        return array_join(segments, placeholder)

    # Wrap in a one-element array so the text is split once rather than once per secret.
    return transform(array(split(text, "")), redact_chars)[0]


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, or null if the rule is skipped."""
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        matches.alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
    )

    def get_lengths(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("index"),
            *(F.length(part[name]).alias(name) for name in ("gap", "match", "secret")),
            lit(rule.min_length).alias("min_length"),
        )

    rule_applies = array_contains("versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(rule_applies, transform(parts, get_lengths))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger entries for blobs. End offsets are a running sum of gap and match lengths."""
    matches = flatten(array_compact(array(*map(_match_and_gap_lengths, rules))))
    running_window = Window.partitionBy("blob_id", "version").orderBy("index")
    end = col("end")
    finding = struct(
        "version",
        (end - col("match")).alias("start"),
        end,
        (end - col("secret")).alias("secret_start"),
    )
    meets_min_length = col("secret") >= col("min_length")
    return (
        blobs.select("blob_id", "versions", inline_outer(matches))
        .withColumn("end", F.sum(col("gap") + col("match")).over(running_window))
        .groupBy("blob_id", "versions")
        .agg(collect_list(when(meets_min_length, finding)).alias("findings"))
    )
