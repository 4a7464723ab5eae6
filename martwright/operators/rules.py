"""Rule-based text classification using an ordered list of LIKE patterns."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

# Maximum rules per CASE WHEN expression, to bound its size as the rule list grows.
_RULES_PER_CHUNK = 200


@dataclass(frozen=True, order=True)
class Rule:
    """A labeled, case-sensitive LIKE pattern that must match the entire value.

    '%' matches any text and '_' matches any single character.
    """

    rule_id: int
    pattern: str
    label: str

    def matches(self, value: Column) -> Column:
        full_match = value.like(self.pattern.replace("\\", "\\\\"))
        if "_" not in self.pattern:
            return full_match
        # Spark evaluates patterns with '_' as a regex; a substring check skips it for most values.
        return value.contains(max(re.split("[%_]", self.pattern), key=len)) & full_match


@dataclass(frozen=True)
class RuleList:
    """Rules in order of precedence, evaluated as one expression with literal patterns.

    Classification needs no join or shuffle, and Spark simplifies most patterns to
    prefix, suffix or equality checks.
    """

    rules: tuple[Rule, ...]

    @classmethod
    def from_table(cls, rules: DataFrame) -> RuleList:
        """Load rules from `rule_id`, `pattern` and `label` rows; the lowest id takes precedence.

        Collecting is safe because rules are hand-written config and do not grow with the data.
        """
        rows = rules.select("rule_id", "pattern", "label").collect()
        return cls(tuple(sorted(Rule(*row) for row in rows)))

    def label(self, value: Column, default: str) -> Column:
        """Return the label of the first matching rule, or `default`. Null matches no rule."""
        return coalesce(self._first_match(value, lambda rule: rule.label), lit(default))

    def winner(self, value: Column) -> Column:
        """Return the id of the first matching rule, or null if none matches."""
        return self._first_match(value, lambda rule: rule.rule_id).cast("bigint")

    def matches(self, value: Column) -> Column:
        """Return the ids of all matching rules in order of precedence."""
        matched_ids = [when(rule.matches(value), rule.rule_id) for rule in self.rules]
        return array_compact(array(*matched_ids).cast("array<bigint>"))

    def _first_match(
        self, value: Column, get_result: Callable[[Rule], int | str]
    ) -> Column:
        chunks = []
        for start in range(0, len(self.rules) + 1, _RULES_PER_CHUNK):
            case_expr = when(lit(False), None)
            for rule in self.rules[start : start + _RULES_PER_CHUNK]:
                case_expr = case_expr.when(rule.matches(value), get_result(rule))
            chunks.append(case_expr)
        return coalesce(*chunks)
