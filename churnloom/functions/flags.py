"""Null-safe indicator columns. A null input matches no value, so the result is never null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Level = int | str


def flag_equals(column: Column, value: Level) -> Column:
    """Return 1 if the column equals ``value``, otherwise 0."""
    return column.eqNullSafe(value).cast("int")


def flag_not_equals(column: Column, value: Level) -> Column:
    """Return 0 if the column equals ``value``, otherwise 1."""
    return flag_not_in(column, [value])


def flag_not_in(column: Column, values: Sequence[Level]) -> Column:
    """Return 0 if the column is in ``values``, otherwise 1."""
    return when(column.isin(*values), 0).otherwise(1)


def has_activity(count: Column) -> Column:
    """Return whether a count is greater than zero."""
    return coalesce(count > 0, lit(False))


def one_hot(column: Column, prefix: str, levels: Sequence[Level]) -> dict[str, Column]:
    """One-hot encode a column as ``<prefix>_<level>`` flags. ``<prefix>_unk`` covers the rest, so they sum to 1."""
    level_flags = {f"{prefix}_{level}": flag_equals(column, level) for level in levels}
    return {**level_flags, f"{prefix}_unk": flag_not_in(column, levels)}
