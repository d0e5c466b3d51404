"""Classification by an ordered list of rules, where the first match wins."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgeline.functions.text import sql_string_literal


@dataclass(frozen=True)
class Rule:
    """A label and the SQL predicates under which it applies. Null is treated as false.

    `condition` is a row-level predicate. `evidence` is a cross-row predicate, on columns derived from
    other rows. `number` identifies the rule; its position in the list determines precedence.
    """

    number: int
    label: str
    condition: str = "true"
    evidence: str | None = None


@dataclass(frozen=True)
class RuleList:
    """Rules in order of precedence. Editing methods return a new list.

    Evaluation has two steps to avoid shuffling the many columns that the conditions reference:
    `own_matches` reduces them to one small array in the scan stage, and `winner` later combines that
    array with the cross-row evidence.
    """

    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if not self.rules or len(set(self.numbers)) < len(self.rules):
            raise ValueError(
                "a rule list needs at least one rule, and each rule its own number"
            )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    @property
    def numbers(self) -> list[int]:
        return [rule.number for rule in self.rules]

    def self_evident(self, numbers: Collection[int]) -> "RuleList":
        """Return the subset of the given rules that need no cross-row evidence."""
        return RuleList(
            tuple(
                rule
                for rule in self
                if rule.number in numbers and rule.evidence is None
            )
        )

    def insert_after(self, number: int, rule: Rule) -> "RuleList":
        """Return a copy with `rule` inserted directly after rule `number`."""
        index = self._place(number) + 1
        return RuleList((*self.rules[:index], rule, *self.rules[index:]))

    def require(self, numbers: Collection[int], condition: str) -> "RuleList":
        """Return a copy in which the given rules also require `condition`."""
        return self.reword(numbers, lambda existing: f"({existing}) AND ({condition})")

    def reword(
        self, numbers: Collection[int], transform: Callable[[str], str]
    ) -> "RuleList":
        """Return a copy with `transform` applied to the condition of each of the given rules."""
        rules = list(self.rules)
        for index in map(self._place, numbers):
            rules[index] = replace(
                rules[index], condition=transform(rules[index].condition)
            )
        return RuleList(tuple(rules))

    def first_match(self) -> Column:
        """Return the first matching rule's number in one step. Requires every column the rules reference."""
        return self._first([_with_evidence(rule, rule.condition) for rule in self])

    def own_matches(self) -> Column:
        """Return a boolean array indicating whether each rule's row-level condition holds."""
        return F.expr(
            f"array({', '.join(f'({rule.condition}) IS TRUE' for rule in self)})"
        )

    def winner(self, matches_col: str) -> Column:
        """Return the number of the first rule whose condition and evidence hold, or null if there is none."""
        return self._first(self._tests(matches_col))

    def true_rules(self, matches_col: str) -> Column:
        """Return the numbers of all rules whose condition and evidence hold, in order of precedence."""
        number_exprs = (
            f"if({predicate}, {rule.number}, NULL)"
            for rule, predicate in zip(self, self._tests(matches_col))
        )
        return F.expr(f"array_compact(array({', '.join(number_exprs)}))")

    def label_of(self, number_col: str) -> Column:
        """Map the rule number in `number_col` to its label."""
        when_clauses = " ".join(
            f"WHEN {rule.number} THEN {sql_string_literal(rule.label)}" for rule in self
        )
        return F.expr(f"CASE {number_col} {when_clauses} END")

    def _tests(self, matches_col: str) -> list[str]:
        return [
            _with_evidence(rule, f"{matches_col}[{index}]")
            for index, rule in enumerate(self)
        ]

    def _first(self, predicates: list[str]) -> Column:
        return F.expr(
            f"CASE {' '.join(f'WHEN {predicate} THEN {rule.number}' for rule, predicate in zip(self, predicates))} END"
        )

    def _place(self, number: int) -> int:
        if number not in self.numbers:
            raise ValueError(f"there is no rule {number}")
        return self.numbers.index(number)


def first_matching_label(**conditions: str) -> Column:
    """Return the name of the first true SQL condition, or null. For short lists that need no rule numbers."""
    return F.expr(
        f"CASE {' '.join(f'WHEN {predicate} THEN {sql_string_literal(label)}' for label, predicate in conditions.items())} END"
    )


def _with_evidence(rule: Rule, predicate: str) -> str:
    return f"({predicate}) AND ({rule.evidence})" if rule.evidence else predicate
