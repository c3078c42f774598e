"""Select the latest rows for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_last, rank, struct

from churnloom.operators.joins import left_join_salted_facts
from churnloom.operators.skew import MAX_HOT_KEYS, HotKeys, get_hot_key_threshold
from churnloom.storage.workspace import create_local_dataframe


def get_max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's greatest row by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Using an aggregate allows partial aggregation before the shuffle and also works on streaming DataFrames.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    max_rows = df.groupBy(key).agg(F.max(struct(*sort_columns)).alias("_row"))
    return max_rows.select(
        *(name if name == key else f"_row.{name}" for name in df.columns)
    )


def join_latest_rows(
    subjects: DataFrame,
    facts: DataFrame,
    key: str,
    order_by: str,
    key_summary: DataFrame | None = None,
) -> DataFrame:
    """Left-join each subject to its facts with the greatest ``order_by``, or to nulls if it has no facts.

    Ties and duplicates are kept. If ``order_by`` is null in all of a subject's facts, they all tie.

    Pass ``key_summary`` to skip the scans that detect hot keys. It is a materialized or cached table of each key,
    its maximum ``order_by`` and its fact count.
    """
    hot_keys, maxima = (
        _sample_hot_key_maxima(facts, key, order_by)
        if key_summary is None
        else _get_hot_key_maxima_from_summary(key_summary)
    )
    candidates = (
        _drop_outdated_hot_key_rows(facts, key, order_by, maxima) if maxima else facts
    )
    tied_hot_keys = hot_keys.given(
        facts.sparkSession, [(value, tie_count) for value, _, tie_count in maxima]
    )
    latest_first = Window.partitionBy(*tied_hot_keys.shuffle_keys).orderBy(
        desc_nulls_last(order_by)
    )
    ranked = tied_hot_keys.scatter(candidates).withColumn(
        "_rank", rank().over(latest_first)
    )
    return left_join_salted_facts(
        subjects, ranked.filter(col("_rank") == 1).drop("_rank"), tied_hot_keys
    )


def _sample_hot_key_maxima(
    facts: DataFrame, key: str, order_by: str
) -> tuple[HotKeys, list[Row]]:
    """Detect hot keys by sampling, and collect each one's maximum ``order_by`` and the number of rows tied at it."""
    hot_keys = HotKeys.find(facts, key)
    if not hot_keys.slices:
        return hot_keys, []
    value_counts = (
        facts.filter(col(key).isin(*hot_keys.slices)).groupBy(key, order_by).count()
    )
    return hot_keys, get_max_row_per_key(value_counts, key, [order_by]).collect()


def _get_hot_key_maxima_from_summary(
    key_summary: DataFrame,
) -> tuple[HotKeys, list[Row]]:
    """Read hot key maxima from a summary, whose row counts are only an upper bound on the number of ties."""
    spark, (key, _, count_column) = key_summary.sparkSession, key_summary.columns
    maxima = (
        key_summary.filter(col(count_column) > get_hot_key_threshold(spark))
        .orderBy(desc(count_column))
        .take(MAX_HOT_KEYS)
    )
    return (
        HotKeys.none_among(
            spark, key, key_summary.agg(F.sum(count_column)).first()[0] if maxima else 0
        ),
        maxima,
    )


def _drop_outdated_hot_key_rows(
    facts: DataFrame, key: str, order_by: str, maxima: Sequence[Row]
) -> DataFrame:
    """Drop hot keys' older rows before the shuffle. A key's remaining rows tie, so they can be ranked per salt bucket."""
    dtypes = dict(facts.dtypes)
    maxima_df = create_local_dataframe(
        facts.sparkSession,
        maxima,
        f"{key} {dtypes[key]}, _peak {dtypes[order_by]}, _tied bigint",
    )
    return (
        facts.join(broadcast(maxima_df), key, "left")
        .filter(col("_peak").isNull() | (col(order_by) == col("_peak")))
        .select(*facts.columns)
    )
