"""Column expressions for cleaning, clipping and imputing raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, nanvl, when

# Ages are self-reported. These are the plausible bounds and the value imputed for nulls.
YOUNGEST, OLDEST, USUAL_AGE = 18, 70, 25

# Placeholder for a missing count or amount where null can't be used.
SENTINEL = -1


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null. Spark otherwise propagates NaN through sums and sorts it above every number."""
    return nanvl(column, lit(None))


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(column < low, low).when(column > high, high).otherwise(column)


def clean_age(
    age: Column, low: int = YOUNGEST, high: int = OLDEST, missing: int = USUAL_AGE
) -> Column:
    """Clamp ages to ``[low, high]`` and fill nulls with ``missing``."""
    return coalesce(clamp(age, low, high), lit(missing))


def capped(count: Column, cap: int, missing: int = SENTINEL) -> Column:
    """Limit a count to ``cap`` so highly active accounts don't dominate its scale. Nulls become ``missing``."""
    return when(count.isNull(), missing).otherwise(least(count, lit(cap)))


def signed_gender(gender: Column) -> Column:
    """Encode gender as -1 for female, 1 for male and 0 otherwise. Matching is case-insensitive."""
    return (
        when(gender.rlike(r"(?i)\Afemale\z"), -1)
        .when(gender.rlike(r"(?i)\Amale\z"), 1)
        .otherwise(0)
    )
