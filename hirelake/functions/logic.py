"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    from_json,
    lit,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call; ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    The optimizer inlines a regular column's expression into every filter on that column, but does
    not inline the output of a generator.
    """
    return explode(array(expr))


def _tree_reduce(
    op: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Reduce pairwise to keep the expression tree shallow enough for the analyzer."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(
        _tree_reduce(op, conditions[:middle]), _tree_reduce(op, conditions[middle:])
    )
