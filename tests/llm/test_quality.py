import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnloom.llm import jobs
from churnloom.llm.attention import GatedAttention, TrainingConfig
from churnloom.llm.passages import count_passages, extract_passage_features
from churnloom.llm.quality import QualityClassifier
from churnloom.llm.texts import Texts
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_junk_text,
    make_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
SHORT_TRAINING = TrainingConfig(steps=300)


def make_partly_junk_text(seed):
    """Generate mostly clean text with one junk section, so detecting it requires passage-level attention."""
    return f"{make_prose(seed, 100 + seed % 7 * 40)}\n{make_junk_text(seed, 110)}\n{make_prose(-seed, 300)}"


def extract_features(*texts):
    return np.concatenate(
        list(
            extract_passage_features(
                Texts.of(pa.array([text.encode() for text in texts]))
            )
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = make_documents(
        spark,
        [
            (
                doc_id,
                (
                    make_prose(doc_id, 600)
                    if doc_id % 2
                    else make_partly_junk_text(doc_id)
                ),
            )
            for doc_id in range(120)
        ],
    )
    return docs_df, create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return QualityClassifier.fit(*labelled, training=SHORT_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 0.5])
    untrained_model = GatedAttention.untrained(
        5, TrainingConfig(encoding_width=4, attention_width=3)
    )
    model = GatedAttention(*(rng.normal(size=layer.shape) for layer in untrained_model))
    instances = rng.normal(size=(7, 5))

    def compute_perturbed_loss(layer, index, delta):
        layer[index] += delta
        predicted = model.predict(model.encode(instances), bag_sizes)
        layer[index] -= delta
        return -np.mean(
            labels * np.log(predicted) + (1 - labels) * np.log(1 - predicted)
        )

    for layer, gradient in zip(model, model.gradients(instances, bag_sizes, labels)):
        for index in np.ndindex(layer.shape):
            numerical_gradient = (
                compute_perturbed_loss(layer, index, 1e-6)
                - compute_perturbed_loss(layer, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_features_are_independent_of_batching():
    texts = [make_prose(1), "a", make_prose(2, 200_000), make_prose(1), " "]
    assert np.array_equal(
        extract_features(*texts),
        np.concatenate([extract_features(text) for text in texts]),
    )
    assert (
        len(extract_features(*texts))
        == count_passages(Texts.of(pa.array([text.encode() for text in texts]))).sum()
    )


def test_junk_passage_gets_highest_attention_weight(classifier):
    passages = np.concatenate(
        [
            extract_features(make_prose(500, 800)),
            extract_features(make_junk_text(501, 40)),
        ]
    )
    weights = classifier.network.attend(
        classifier.network.encode(passages), np.array([len(passages)])
    )
    assert weights.sum() == pytest.approx(1) and weights[-1] > 0.5


def test_edge_case_rows_get_valid_scores_and_long_texts_are_not_truncated(
    spark, classifier
):
    long_text = make_prose(900, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {make_junk_text(1, 400)}",
        make_prose(901, 300_000),
    ]
    scored_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[:2] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-2] < 0.5 < min(scores[-3], scores[-1])
    assert "Exchange" not in physical_plan(scored_df)


def test_accepted_rows_are_unchanged_despite_column_name_collisions(spark, classifier):
    clean_rows = [
        (None, make_prose(700, 600)),
        (1, make_prose(701, 600)),
        (1, make_prose(701, 600)),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [*clean_rows, (2, make_partly_junk_text(702)), (3, None)])
    )
    restored = QualityClassifier.from_json(classifier.to_json())
    assert_same_rows(
        restored.accepted(docs_df),
        with_clashing_columns(make_documents(spark, clean_rows)),
    )
    assert restored.accepted(docs_df.limit(0)).isEmpty()


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_rows(
    spark, labelled, classifier
):
    docs_df, labels_df = labelled
    noisy_docs_df = docs_df.union(docs_df).union(
        make_documents(
            spark, [(None, "a"), (200, None), (201, ""), (202, "b"), (203, "c")]
        )
    )
    invalid_labels_df = create_local_dataframe(
        spark,
        [(None, 1), (200, 1), (201, 0), (202, None), (203, 7), (999, 1)],
        LABEL_SCHEMA,
    )
    refitted = QualityClassifier.fit(
        with_clashing_columns(noisy_docs_df.repartition(5)),
        labels_df.union(labels_df).union(invalid_labels_df),
        training=SHORT_TRAINING,
    )
    assert refitted.to_json() == classifier.to_json()


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_bytes": 10}])
def test_scores_default_to_one_half_without_training_data(labelled, bound):
    untrained = QualityClassifier.fit(*labelled, **bound)
    assert labelled[0].select(untrained.score("text")).distinct().collect() == [(0.5,)]


def test_held_out_documents_are_classified_correctly(spark, small):
    scored_pdf = jobs.quality_scores(spark, small).toPandas()
    assert len(scored_pdf) == pq.read_metadata(f"{small}/documents.parquet").num_rows
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{small}/labels.parquet").to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9
