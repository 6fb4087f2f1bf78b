"""Expressions that control query plan structure."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct


def evaluate_once(columns: dict[str, Column]) -> Column:
    """Wrap expensive expressions in a generator so that they are evaluated once per row.

    When Catalyst pushes a predicate below a plain projection, it inlines the expression at every
    reference. Predicates on a generator's output are not pushed down.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def collect_list_ordered(value_col: str, order_by: str = "position") -> Column:
    """Aggregate values into an array sorted by ``order_by``. Intended for small groups."""
    return expr(
        f"sort_array(collect_list(struct({order_by}, {value_col}))).{value_col}"
    )
