"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are document-level only. Each passage is encoded, gated attention learns which passages predict the label, and
their weighted mean is scored. Scoring is a projection and needs no shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from churnloom.llm.attention import GatedAttention, TrainingConfig
from churnloom.llm.columns import encode_utf8
from churnloom.llm.passages import (
    NUM_FEATURES,
    count_passages,
    extract_passage_features,
)
from churnloom.llm.texts import Texts, sizes_to_offsets
from churnloom.storage.workspace import materialize, scratch_scope

ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    network: GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_documents: int = 10_000,
        max_bytes: int = 64 << 20,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on up to ``max_documents`` untruncated labelled texts, totalling at most ``max_bytes``.

        Documents are sampled by a hash of the key. Labels other than 0 and 1, null keys, and null or empty texts are
        ignored. Duplicate keys are collapsed to their minimum text and mean label. With no usable training data, the
        model scores every non-empty text as 0.5.
        """
        texts = docs.select(col(key).alias("key"), col(text).alias("text"))
        doc_labels = labels.select(
            col(key).alias("key"), col(label).cast("double").alias("label")
        )
        with scratch_scope():
            sample = _sample_labelled_documents(
                texts, doc_labels, max_documents, max_bytes
            )
            bags = (
                sample.select(
                    "key", "label", _pack_passage_features(col("text")).alias("bag")
                )
                .toArrow()
                .sort_by("key")
            )
        packed = Texts.of(bags["bag"].combine_chunks())
        instances = packed.data.view(np.float16).reshape(-1, NUM_FEATURES)
        bag_sizes = packed.sizes // (instances.itemsize * NUM_FEATURES)
        return cls(
            GatedAttention.fit(instances, bag_sizes, bags["label"].to_numpy(), training)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using every passage without truncation. Null and empty texts score 0."""
        network = self.network

        @arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            texts = Texts.of(column)
            scores = np.zeros(len(column))
            bag_sizes = count_passages(texts)
            if bag_sizes.any():
                encoded = np.concatenate(
                    [network.encode(block) for block in extract_passage_features(texts)]
                )
                scores[bag_sizes > 0] = network.predict(
                    encoded, bag_sizes[bag_sizes > 0]
                )
            return pa.array(scores)

        return quality_score(encode_utf8(text))

    def accepted(
        self,
        docs: DataFrame,
        text: str = "text",
        threshold: float = ACCEPTANCE_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. Duplicates are all kept or all dropped."""
        return docs.filter(self.score(text) >= threshold)

    def to_json(self) -> str:
        return json.dumps(
            {name: layer.tolist() for name, layer in self.network._asdict().items()}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "QualityClassifier":
        return cls(
            GatedAttention(
                **{
                    name: np.array(layer)
                    for name, layer in json.loads(json_str).items()
                }
            )
        )


def _sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    sample_order = (xxhash64("key"), "key")
    text_bytes = octet_length("text")
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(texts.select("key").distinct(), "key", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    valid_docs = texts.join(broadcast(sampled_labels), "key").filter(
        text_bytes.between(1, max_bytes)
    )
    sample = materialize(
        valid_docs.groupBy("key", "label").agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum(text_bytes).over(Window.orderBy(*sample_order))
    keys_within_limit = sample.select("key", cumulative_bytes.alias("bytes")).filter(
        col("bytes") <= max_bytes
    )
    return sample.join(broadcast(keys_within_limit), "key", "left_semi")


def _pack_passage_features(text: Column) -> Column:
    """Serialize the features of all of a text's passages as a float16 buffer."""

    @arrow_udf("binary")
    def passage_bag(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        features = np.concatenate(
            [block.astype(np.float16) for block in extract_passage_features(texts)]
        )
        return pa.array(
            [
                bag.tobytes()
                for bag in np.split(
                    features, sizes_to_offsets(count_passages(texts))[1:-1]
                )
            ]
        )

    return passage_bag(encode_utf8(text))
