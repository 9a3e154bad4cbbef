"""Helpers for validating and adding DataFrame columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` for the first column in ``names`` that is missing. Matching is case-sensitive."""
    for name in names:
        if name not in rows.columns:
            raise ValueError(
                f"Required column '{name}' is missing; the rows have {rows.columns}"
            )


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this gives the optimizer not-null constraints."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and lambdas do not recompute them.

    Spark inlines a projected expression into the filters and lambdas that use it. It cannot inline
    generator output, so the columns are wrapped in a generator that yields exactly one row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
