"""Optimization barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Catalyst does not inline it into downstream filters or aggregates."""
    return explode(array(expr))
