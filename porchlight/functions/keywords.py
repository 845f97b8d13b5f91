"""Keyword rules that answer a prompt without a language model."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BRANCH = "none"


@dataclass(frozen=True)
class KeywordRule:
    """A rule that matches text containing any of ``triggers``. All keywords are lowercase substrings.

    The answer is true if the text contains at least one of ``needs`` (when specified) and none of ``vetoes``.
    """

    branch: str
    triggers: tuple[str, ...]
    needs: tuple[str, ...] = ()
    vetoes: tuple[str, ...] = ()


# Keyword rules for the doorman, pet and microwave questions. The first matching rule wins.
AMENITY_RULES = (
    KeywordRule(
        "doorman", triggers=("doorman", "concierge"), needs=("24/7", "full-time")
    ),
    KeywordRule("pet", triggers=("pet",), needs=("allowed",), vetoes=("no pet",)),
    KeywordRule("microwave", triggers=("microwave",)),
)


def match_keyword_rule(
    text: Column, rules: Sequence[KeywordRule] = AMENITY_RULES
) -> Column:
    """Return the name of the first rule that matches the text, or ``NO_BRANCH`` if none does."""
    return _first_matching_rule(
        F.lower(text), rules, lambda rule: F.lit(rule.branch)
    ).otherwise(NO_BRANCH)


def keyword_answer(
    text: Column, rules: Sequence[KeywordRule] = AMENITY_RULES
) -> Column:
    """Return the answer of the first rule that matches the text, or false if none does."""
    lower_text = F.lower(text)

    def evaluate_rule(rule: KeywordRule) -> Column:
        has_required = (
            _contains_any(lower_text, rule.needs) if rule.needs else F.lit(True)
        )
        return has_required & ~_contains_any(lower_text, rule.vetoes)

    return _first_matching_rule(lower_text, rules, evaluate_rule).otherwise(False)


def _first_matching_rule(
    text: Column,
    rules: Sequence[KeywordRule],
    build_expr: Callable[[KeywordRule], Column],
) -> Column:
    case_expr = F.when(F.lit(False), None)
    for rule in rules:
        case_expr = case_expr.when(_contains_any(text, rule.triggers), build_expr(rule))
    return case_expr


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(
        operator.or_, [text.contains(keyword) for keyword in keywords], F.lit(False)
    )
