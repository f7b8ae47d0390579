"""Filter out low-quality documents with a rule cascade that stops at the first rejection.

Rule costs vary by about 100x, so the rules are profiled on a sample and then applied to all
documents in descending order of rejections per unit cost. The order affects runtime and the
reported rejection reason, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnull, posexplode

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.kernels.measures import METRIC_DEFINITIONS
from hemline.llm.kernels.rules import QualityRule, try_each, try_in_turn

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# These rules assume whitespace-delimited words but are not specific to English.
DEFAULT_RULES = (
    QualityRule("n_words", least=MIN_WORDS),
    QualityRule("repeat_word_share", most=MAX_REPEAT_PERCENT / 100),
    QualityRule("doubled_word_share", most=0.2),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("mean_word_length", least=2, most=15),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("exclamations_per_word", most=0.3),
    QualityRule("capital_share", most=0.5),
    QualityRule("digit_share", most=0.5),
    QualityRule("punctuation_share", most=0.3),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean CPU nanoseconds per document, measured on a sample."""

    rule: QualityRule
    rejected_share: float = 0.0
    nanos: float = 0.0

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanos, 1.0)


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order."""

    steps: tuple[RuleProfile, ...]

    @classmethod
    def tuned_for(
        cls,
        documents: DataFrame,
        rules: Sequence[QualityRule] = DEFAULT_RULES,
        sample_size: int = 2_000,
    ) -> RuleCascade:
        """Order the rules by profiling them on about ``sample_size`` random documents.

        Ties in rejections per unit cost go to the cheaper rule. An empty sample leaves the rules
        in their given order.
        """
        if unknown := {rule.measure for rule in rules} - set(METRIC_DEFINITIONS):
            raise ValueError(f"unknown measures: {sorted(unknown)}")
        sample = documents.sample(
            min(1.0, sample_size / max(documents.count(), 1)), seed=0
        )
        schema = "array<struct<rejects: boolean, nanos: bigint>>"
        trials = apply_kernel(text_or_empty(), partial(try_each, rules), schema)
        means = (
            sample.select(trials.alias("trials"))
            .select(posexplode("trials").alias("rule", "trial"))
            .groupBy("rule")
            .agg(avg(col("trial.rejects").cast("int")), avg("trial.nanos"))
        )
        rule_stats = {index: stats for index, *stats in means.collect()}
        steps = (
            RuleProfile(rule, *rule_stats.get(index, ()))
            for index, rule in enumerate(rules)
        )
        return cls(
            tuple(
                sorted(steps, key=lambda step: (-step.rejections_per_cost, step.nanos))
            )
        )

    def judge(self, documents: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, ``rejected_by`` (a metric name or null), the ``counts`` and ``kept``.

        Requested counts such as ``n_words`` are computed for every document, even if the cascade
        short-circuits before needing them. Null text has no words. Every row is evaluated, even
        with a null or duplicate id. Other columns are ignored.
        """
        evaluated = documents.select("doc_id", self._verdict(counts).alias("verdict"))
        return evaluated.select("doc_id", "verdict.*").withColumn(
            "kept", isnull("rejected_by")
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        return documents.where(self._verdict(()).rejected_by.isNull())

    def _verdict(self, counts: Sequence[str]) -> Column:
        kernel = partial(try_in_turn, [step.rule for step in self.steps], counts)
        schema = ", ".join(
            ["rejected_by string", *(f"{name} bigint" for name in counts)]
        )
        return apply_kernel(text_or_empty(), kernel, schema)
