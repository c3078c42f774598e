"""Strict RFC 4180 field parsing.

Spark's CSV reader silently repairs malformed quoting. Malformed lines in incoming files must be quarantined
instead, so these expressions are used to validate and split each line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Strings that export tools write for missing values.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_VALID_LINE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|[^,"]*+),)*+\z'
_FIELD_PATTERN = rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'

# Up to 18 digits always fit in a bigint. Tools that store integers as floats write 30 as 30.0.
_NUMBER_FORMATS = {
    "bigint": r"\A-?[0-9]{1,18}(?:\.0)?\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,2})?\z",
}

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    quoted_fields = regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unescape_field(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def is_missing(field: Column) -> Column:
    """Check whether a field is one of the ``NULL_MARKERS``."""
    return field.isin(*NULL_MARKERS)


def missing_to_null(field: Column) -> Column:
    """Replace null markers with null."""
    return when(~is_missing(field), field)


def is_number(field: Column, dtype: str) -> Column:
    """Check whether a field matches the numeric format for ``dtype``."""
    return field.rlike(_NUMBER_FORMATS[dtype])


def cast_field(field: Column, dtype: str) -> Column:
    """Cast a null, text or numeric field to ``dtype``, unescaping quotes in strings."""
    if dtype == "string":
        return unescape_field(field)
    return (substring_index(field, ".", 1) if dtype == "bigint" else field).try_cast(
        dtype
    )


def infer_type_index(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the field."""
    return (
        when(is_missing(field), 0)
        .when(field.rlike(r"\A-?[0-9]{1,18}\z"), 1)
        .when(field.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), 2)
        .otherwise(3)
    )
