"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, column_name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(column_name, F.explode(F.array(expression)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), body)[0]
