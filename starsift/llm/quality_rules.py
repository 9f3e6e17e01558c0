"""Heuristic quality rules, with results recorded as a failure bitmask per document.

Texts are scanned once to build a ledger: a table of each document's metrics and a bitmask with one
bit set per failed rule. A policy is a versioned set of rules, so applying one is a bitwise AND, and
ablations and policy comparisons are aggregations over the few distinct masks. All of them can run
on a stored ledger without rescanning the texts.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from starsift.llm.text_measures import with_metrics


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the text metrics. Stored ledgers rely on its ``bit`` never changing."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        """The bitmask with only this rule's bit set."""
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document must pass all of them to be kept."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return reduce(operator.or_, (rule.mask for rule in self.rules), 0)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass the policy."""
        return _failure_bits(self.mask) == 0


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(
    3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"
)
WORD_LENGTH = Rule(
    4, "word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
)
FEW_LETTERS = Rule(5, "few_letters", "100 * n_letter_words < 80 * n_words")
MOSTLY_UPPERCASE = Rule(6, "shouting", "n_upper > n_lower")
BULLET_LIST = Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines")
ELLIPSIS_LINES = Rule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_lines")
TOO_LONG = Rule(9, "too_long", "n_words > 100000")
SOME_REPETITION = Rule(10, "some_repetition", "100 * n_repeat_words > 20 * n_words")

BASE = Policy("base-1", (TOO_SHORT, REPEATED_PHRASES))
_NON_PROSE_RULES = (
    SYMBOLS,
    REPEATED_LINES,
    WORD_LENGTH,
    FEW_LETTERS,
    MOSTLY_UPPERCASE,
    BULLET_LIST,
    ELLIPSIS_LINES,
)
STANDARD = Policy("standard-1", (*BASE.rules, *_NON_PROSE_RULES))
STRICT = Policy("strict-1", (*STANDARD.rules, TOO_LONG, SOME_REPETITION))

RULES = STRICT.rules


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the text metrics and a ``failures`` bitmask of the rules each document fails.

    A null or empty text has 0 for every metric and fails only ``too_short``. All rows, including
    duplicates, are kept with their other columns. Columns with conflicting names are replaced.
    """
    return reevaluate(with_metrics(docs), rules)


def reevaluate(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Recompute ``failures`` from a ledger's metrics using different rules or thresholds."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    masks = (when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules)
    empty_mask = lit(0).cast("long")
    return ledger.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), masks, empty_mask)
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version to each ledger row."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per rule with the effect of removing it from the policy.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` counts those that fail no
    other rule, and ``words_regained`` is their total word count. ``n_kept_without`` counts the
    documents that would be kept without the rule. All counts are zero for an empty ledger.
    """
    failures = _failure_bits(policy.mask)
    reports = [
        struct(
            lit(rule.name).alias("rule"),
            _sum_if("n_docs", _failure_bits(rule.mask) != 0).alias("n_failed"),
            _sum_if("n_docs", failures == rule.mask).alias("n_regained"),
            _sum_if("n_words", failures == rule.mask).alias("words_regained"),
            _sum_if("n_docs", _failure_bits(policy.mask & ~rule.mask) == 0).alias(
                "n_kept_without"
            ),
        )
        for rule in policy.rules
    ]
    return (
        _aggregate_by_failure_mask(ledger)
        .agg(array(*reports).alias("reports"))
        .select(inline("reports"))
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Aggregate document counts, word counts and ``failures`` by the outcome of both policies."""
    return (
        _aggregate_by_failure_mask(ledger)
        .groupBy(old.keeps().alias("kept_before"), new.keeps().alias("kept_after"))
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_words").alias("n_words"),
            bit_or("failures").alias("failures"),
        )
    )


def _failure_bits(mask: int) -> Column:
    return col("failures").bitwiseAND(mask)


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(name: str, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(name))))
