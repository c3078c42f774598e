import json
from dataclasses import replace

import numpy as np
import pytest

from churnloom.features.cases import FOREST_PREDICTORS
from churnloom.models.importance import impurity_importance
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows


def make_synthetic_cases(spark, genders, label_fn, num_rows=600, seed=0):
    """Build a DataFrame of cases with random predictors and a constant ``bd``, labeled by ``label_fn``."""
    rng = np.random.default_rng(seed)
    records = []
    for i in range(num_rows):
        features = dict(zip(FOREST_PREDICTORS, rng.integers(0, 100, size=10).tolist()))
        features.update(
            bd=30, gender=genders[i % len(genders)], total_secs=rng.random()
        )
        records.append((f"k{i}", int(label_fn(features)), *features.values()))
    dtypes = {
        **dict.fromkeys(FOREST_PREDICTORS, "bigint"),
        "gender": "string",
        "total_secs": "double",
    }
    return create_local_dataframe(
        spark,
        records,
        "msno string, is_churn bigint, " + ", ".join(map(" ".join, dtypes.items())),
    )


def collect_predictions(forest, df) -> dict:
    return dict(forest.predict(df).select("msno", "prediction").collect())


def test_importance_is_fraction_of_impurity_reduction_across_all_trees(spark, tmp_path):
    # Synthetic trees: the first reduces impurity by 100 * 0.1 on a and 50 * 0.04 on b, the second by 100 * 0.04 on b.
    nodes = [
        (0, 1, 0, 100.0, 0.1),
        (0, 2, 1, 50.0, 0.04),
        (0, -1, -1, 50.0, -1.0),
        (1, 1, 1, 100.0, 0.04),
    ]
    node_schema = "struct<leftChild int, split struct<featureIndex int>, impurityStats array<double>, gain double>"
    node_rows = [
        (tree, (child, (feature,), [row_count], gain))
        for tree, child, feature, row_count, gain in nodes
    ]
    create_local_dataframe(
        spark, node_rows, f"treeID int, nodeData {node_schema}"
    ).write.parquet(f"{tmp_path}/v/trees/data")
    metadata = {
        "version": "v",
        "formula": {"predictors": ["a", "b", "c"], "categories": []},
        "bands": {},
    }
    files.write_text(spark, f"{tmp_path}/forest.json", json.dumps(metadata))
    assert_same_rows(
        impurity_importance(spark, str(tmp_path)),
        [("a", 10 / 16, 1), ("b", 6 / 16, 2), ("c", 0.0, 3)],
    )
