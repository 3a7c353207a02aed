"""Small helpers for building projections."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row, where it is selected. Use at most once per projection.

    The optimizer inlines an ordinary expression into every pushed-down filter and every aggregate
    that uses it, but it does not inline generators. This avoids parsing a string twice, or
    rebuilding a struct at each step of a fold.
    """
    return F.explode(F.array(value))


def null_unless(condition: Column, *columns: str) -> list[Column]:
    """Return the columns with their original names, set to null unless ``condition`` is true."""
    return [F.when(condition, F.col(column)).alias(column) for column in columns]


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true if all of the columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
