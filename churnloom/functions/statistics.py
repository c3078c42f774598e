"""Loss functions, and aggregates that handle edge cases in Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    log,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from churnloom.functions.cleaning import clamp

PROBABILITY_EPSILON = 1e-15

# A sketch retains 2**14 hashes: exact up to that many distinct values, with a 0.8% standard error beyond.
SKETCH_BITS = 14


def log_loss(
    label: Column, probability: Column, epsilon: float = PROBABILITY_EPSILON
) -> Column:
    """Return the per-row log loss, clipping the probability away from 0 and 1 to keep the loss finite.

    The loss is linear in the label, so passing a group's churn rate as ``label`` gives the group's mean loss.
    """
    clipped = clamp(probability, epsilon, 1 - epsilon)
    return -(label * log(clipped) + (1 - label) * log(1 - clipped))


def squared_error(label: Column, prediction: Column) -> Column:
    """Return the per-row squared error."""
    return F.pow(prediction - label, 2)


def sample_stddev(column: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return stddev_samp(column) * varies(column).cast("int")


def varies(column: Column) -> Column:
    """Return whether a column has at least two distinct values.

    Compares min and max, because merging partial variances can give a slightly nonzero result for a constant column.
    """
    return F.min(column) < F.max(column)


def estimate_distinct_count(column: Column) -> Column:
    """Estimate the number of distinct non-null values. Row order and duplicates do not affect the result."""
    return theta_sketch_estimate(distinct_sketch(column))


def distinct_sketch(column: Column) -> Column:
    """Build a theta sketch of the non-null values, hashing them first so that empty strings are not skipped."""
    return theta_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
