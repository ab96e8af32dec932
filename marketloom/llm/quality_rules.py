"""Interpretable quality rules that are learned from labels and can be reviewed and edited by hand.

Uses sequential covering based on IREP (Fürnkranz and Widmer, 1994): grow a conjunction of thresholds on two thirds of
the examples, prune it on the other third, remove the covered examples, and repeat until no acceptable rule is found.
The result is a single ``CASE WHEN`` expression that returns the first rule a text violates.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from marketloom.llm.documents import limit_arrow_batch_size, sample_labelled_documents
from marketloom.llm.text_statistics import COUNT_COLUMNS, text_counts

# Statistics available to rules, as (numerator, denominator) columns. A denominator of None means the raw count.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_MIN_EXAMPLES_PER_RULE = 3


@dataclass(frozen=True)
class Threshold:
    statistic: str
    comparison: str
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds. A text that meets all of them is rejected."""

    thresholds: tuple[Threshold, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))

    def covers(
        self, statistics: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        conditions = (
            _COMPARISONS[threshold.comparison](
                statistics[threshold.statistic], threshold.value
            )
            for threshold in self.thresholds
        )
        return reduce(operator.and_, conditions)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    min_precision: float = 0.75,
    min_coverage: float = 0.003,
) -> list[Rule]:
    """Learn an ordered list of rules that predict label 0 from the statistics of at most ``max_examples`` documents.

    ``labels`` has the columns ``doc_id`` and ``label``. A rule must cover at least ``min_coverage`` of the examples,
    and at least ``min_precision`` of those must have label 0. Null ids and null or conflicting labels are dropped, and
    duplicate rows count once. The list is empty unless both labels are present. Ties go to the shorter rule.
    """
    sample = sample_labelled_documents(docs, labels, max_examples).select(
        "doc_id", "label", text_counts().alias("counts")
    )
    statistics = [value.alias(name) for name, value in _statistic_columns().items()]
    sample = sample.select("doc_id", "label", "counts.*").select(
        "doc_id", "label", *statistics
    )
    examples = (
        sample.toArrow()
        .to_pandas()
        .sort_values("doc_id")
        .assign(bad=lambda df: df["label"] == 0)
    )

    min_support = max(_MIN_EXAMPLES_PER_RULE, min_coverage * len(examples))
    rules: list[Rule] = []
    while examples["bad"].sum() >= min_support:
        prune_mask = examples.groupby("bad").cumcount() % 3 == 2
        thresholds = _grow_rule(examples[~prune_mask])
        if not thresholds:
            break
        rule = _prune_rule(thresholds, examples[prune_mask])
        covered = rule.covers(examples)
        if (
            covered.sum() < min_support
            or examples["bad"][covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
    return rules


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Build an expression over the count columns that returns the first violated rule as a string, or null."""
    statistics = _statistic_columns()
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``text_statistics`` counts and ``broken_rule``, which is null if the text passes. Requires no shuffle.

    Texts are never truncated. A null or empty text is evaluated with all counts and ratios equal to 0.
    Duplicate rows get the same result, other columns pass through, and existing columns with the same names are
    replaced. Empty input returns an empty result.
    """
    with_counts = limit_arrow_batch_size(docs).withColumn("n_words", text_counts())
    with_counts = with_counts.withColumns(
        {name: col("n_words")[name] for name in COUNT_COLUMNS}
    )
    return with_counts.withColumn("broken_rule", first_violated_rule(rules))


def _statistic_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
        for name, (numerator, denominator) in STATISTICS.items()
    }


def _grow_rule(examples: pd.DataFrame) -> list[Threshold]:
    """Greedily add thresholds by information gain until only bad examples are covered or no gain is positive."""
    thresholds = []
    while examples["bad"].any() and not examples["bad"].all():
        gain, best = max(
            (_find_best_threshold(examples, name) for name in STATISTICS),
            key=lambda candidate: candidate[0],
        )
        if gain <= 0:
            break
        thresholds.append(best)
        examples = examples[Rule((best,)).covers(examples)]
    return thresholds


def _find_best_threshold(
    examples: pd.DataFrame, statistic: str
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain and its threshold, splitting midway between adjacent values of the statistic."""
    by_value = examples.groupby(statistic)["bad"].agg(["sum", "count"]).cumsum()
    if len(by_value) < 2:
        return 0.0, None
    values = by_value.index.to_numpy()
    cumulative = by_value.to_numpy()
    bad_counts, covered_counts = np.stack(
        [cumulative[-1] - cumulative[:-1], cumulative[:-1]]
    ).transpose(2, 0, 1)
    gains = bad_counts * np.log(
        np.maximum(bad_counts, 1) / covered_counts / examples["bad"].mean()
    )
    side, split = np.unravel_index(gains.argmax(), gains.shape)
    return gains[side, split], Threshold(
        statistic, (">", "<=")[side], float(values[split] + values[split + 1]) / 2
    )


def _prune_rule(thresholds: Sequence[Threshold], examples: pd.DataFrame) -> Rule:
    """Prune the rule to the shortest prefix of ``thresholds`` that maximises accuracy on ``examples``."""
    rewards = np.where(examples["bad"], 1, -1)
    candidates = [
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    ]
    best = max(candidates, key=lambda rule: rewards[rule.covers(examples)].sum())
    # Keep only the last threshold per statistic and comparison, since it is the tightest.
    return Rule(
        tuple(
            {
                (threshold.statistic, threshold.comparison): threshold
                for threshold in best.thresholds
            }.values()
        )
    )
