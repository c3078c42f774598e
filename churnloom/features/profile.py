"""Subscriber profile features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from churnloom.functions.cleaning import clean_age
from churnloom.functions.dates import AS_OF, days_before, decode_date, months_before
from churnloom.functions.flags import one_hot

# Known categories for one-hot encoding gender and registration channel.
GENDERS = ("male", "female")
CHANNELS = (3, 4, 7, 9, 13)

UNKNOWN = "unknown"


def gender_flags() -> dict[str, Column]:
    """One-hot encode gender as ``gen_male``, ``gen_female`` and ``gen_unk``. Case- and whitespace-sensitive."""
    return one_hot(col("gender"), "gen", GENDERS)


def channel_flags() -> dict[str, Column]:
    """One-hot encode the registration channel as ``reg_via_*`` flags, with ``reg_via_unk`` for unknown values."""
    return one_hot(col("registered_via"), "reg_via", CHANNELS)


def channel_name() -> Column:
    """Return the registration channel as a string, mapping unrecognized values to ``UNKNOWN``."""
    channel = col("registered_via")
    return when(channel.isin(*CHANNELS), channel.cast("string")).otherwise(UNKNOWN)


def with_profile_features(profiles: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Clean the age column and add the one-hot flags, registration date and tenure.

    Apply this after joining profiles to a cohort, so that subscribers without a profile also get the defaults.
    """
    registration_date = decode_date(col("registration_init_time"), fallback=as_of)
    return profiles.withColumns(
        {
            "bd": clean_age(col("bd")),
            **gender_flags(),
            **channel_flags(),
            "regdate": registration_date,
            "days_since_reg": days_before(registration_date, as_of),
            "months_since_reg": months_before(registration_date, as_of),
        }
    )
