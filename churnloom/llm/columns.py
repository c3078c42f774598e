"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit


def stash_columns(df: DataFrame, **inputs: Column | str) -> DataFrame:
    """Give all columns of ``df`` temporary names to avoid collisions, and append the named ``inputs``."""
    return df.select("*", *inputs.values()).toDF(*_temp_column_names(df), *inputs)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, **results: Column | str
) -> DataFrame:
    """Undo ``stash_columns`` and add ``results``. A result replaces any original column with the same name."""
    stashed_columns = zip(original_df.columns, _temp_column_names(original_df))
    output_columns = {
        name.lower(): (name, value)
        for name, value in (*stashed_columns, *results.items())
    }
    names, values = zip(*output_columns.values())
    return stashed_df.select(*values).toDF(*names)


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def _temp_column_names(df: DataFrame) -> list[str]:
    return [f"_kept{position}" for position in range(len(df.columns))]
