"""Gaussian kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, floor, lit, posexplode

from churnloom.storage.workspace import create_local_dataframe

BINS_PER_BANDWIDTH = 100


def kernel_density(
    df: DataFrame, columns: Sequence[str], points: Sequence[float], bandwidth: float
) -> DataFrame:
    """Estimate each column's density at each point, returning ``column_name``, ``point_no``, ``x`` and ``density``.

    Values are first aggregated into narrow bins, each represented by its mean, so the kernel is evaluated
    per bin rather than per row. The resulting error in a density is less than 0.000005 / ``bandwidth``.
    """
    if not columns:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "column_name string, point_no int, x double, density double",
        )
    value = col("value")
    bins = (
        df.select(*(col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .filter(value.isNotNull())
        .groupBy("column_name", floor(value * (BINS_PER_BANDWIDTH / bandwidth)))
        .agg(avg(value).alias("centre"), count("*").alias("size"))
    )
    grid = posexplode(lit([float(point) for point in points])).alias("point_no", "x")
    distance = (col("x") - col("centre")) / bandwidth
    kernel = exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        bins.select("column_name", "centre", "size", grid)
        .groupBy("column_name", "point_no", "x")
        .agg((F.sum(kernel * col("size")) / F.sum("size")).alias("density"))
    )
