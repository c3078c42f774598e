"""Subscriber fold assignment for cross-validation and holdout testing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from churnloom.schemas import KEY

FOLDS = 10
FOLD_SEED = 1
HELD_OUT_FOLDS = 2


def assign_fold(
    num_folds: int = FOLDS, seed: int = FOLD_SEED, key_cols: Sequence[str] = (KEY,)
) -> Column:
    """Assign each row a fold number from 1 to ``num_folds``.

    The fold is a hash of the subscriber key, so rows with the same key share a fold, no assignment table has to be
    joined, and the result is independent of row order and partitioning.
    """
    return (pmod(xxhash64(lit(seed), *key_cols), lit(num_folds)) + 1).cast("int")


def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets, holding out the first two folds for testing."""
    is_test = assign_fold() <= HELD_OUT_FOLDS
    return df.filter(~is_test), df.filter(is_test)
