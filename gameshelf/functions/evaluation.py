"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return get(transform(array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reuse without recomputing.

    Predicate pushdown inlines a regular column's expression into every filter on it, but the
    optimizer does not inline through a generator.
    """
    return explode(array(value))


def column_or_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, caching the expression by name.

    Each step of building an expression makes several JVM calls, which adds noticeable overhead
    to a micro-batch. Additional arguments must be hashable.
    """

    @cache
    def build_cached(name: str, *args, **kwargs) -> Column:
        return build(col(name), *args, **kwargs)

    @wraps(build)
    def dispatch(column: Column | str, *args, **kwargs) -> Column:
        return (build_cached if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return dispatch
