"""Declarative classification rules that compile to ``CASE`` expressions."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trim, when

from wardmill.functions.text import ascii_lower


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with ``OR``."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with ``AND``."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return all_of(col(column).isNotNull() for column in columns)


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``label`` to rows whose ``column`` matches any of its conditions."""

    label: str
    column: str
    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    starts_with: tuple[str, ...] = ()
    or_null: bool = False

    def applies(self, relaxed: bool = False) -> Column:
        """Build the rule's predicate. ``relaxed`` ignores ASCII case and surrounding spaces."""
        text = ascii_lower(trim(self.column)) if relaxed else col(self.column)

        def normalize(values: tuple[str, ...]) -> list[Column | str]:
            return [ascii_lower(lit(value)) if relaxed else value for value in values]

        conditions = [text.contains(value) for value in normalize(self.contains)]
        conditions += [text.startswith(value) for value in normalize(self.starts_with)]
        if self.equals:
            conditions.append(text.isin(normalize(self.equals)))
        if self.or_null:
            conditions.append(text.isNull())
        return any_of(conditions)


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules where the first match sets the label, falling back to ``default``."""

    rules: tuple[Rule, ...]
    default: str | None = None

    @property
    def columns(self) -> list[str]:
        """The input columns that the rules read."""
        return list(dict.fromkeys(rule.column for rule in self.rules))

    def label(self, relaxed: bool = False) -> Column:
        """Build the label expression. ``relaxed`` ignores ASCII case and surrounding spaces."""
        first_rule, *remaining_rules = self.rules
        case_expr = when(first_rule.applies(relaxed), first_rule.label)
        for rule in remaining_rules:
            case_expr = case_expr.when(rule.applies(relaxed), rule.label)
        return case_expr.otherwise(self.default)
