"""Derive DataFrame columns from caller-supplied rules."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class DerivationRule:
    """A derived column, ``target = function(source, **parameters)``, for any column-to-column function."""

    target: str
    function: Callable[..., Column]
    source: str
    parameters: Mapping[str, Any] = field(default_factory=dict)


def apply_rules(df: DataFrame, rules: Iterable[DerivationRule]) -> DataFrame:
    """Add or replace one column per rule. Rules run in order, so a rule can use an earlier rule's output."""
    for rule in rules:
        df = df.withColumn(
            rule.target, rule.function(col(rule.source), **rule.parameters)
        )
    return df
