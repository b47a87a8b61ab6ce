"""Tests for quality classifier accuracy on unseen texts."""

import numpy as np
import pytest

from tests.builders import frame
from tests.compare import collect_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tillbook.llm import queries
from tillbook.llm.quality import QualityClassifier

LABELS_SCHEMA = "doc_id long, label int"


def text_of(doc_id: int) -> str:
    """Return prose for odd IDs and synthetic low-quality text for even IDs."""
    if doc_id % 2:
        return prose(60, doc_id)
    return ("$$$ ".join(words(60, doc_id)), f"{prose(1, doc_id)} " * 60)[
        doc_id % 4 // 2
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, text_of(n)) for n in range(400)])


@pytest.fixture(scope="module")
def labels(spark):
    return frame(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)])


@pytest.fixture(scope="module")
def classifier(docs, labels) -> QualityClassifier:
    return QualityClassifier.fit(docs, labels)


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out = (
        queries.document_quality(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    evaluated = held_out.selectExpr("quality", "int(predicted = quality) AS right")
    assert [
        recall >= 0.9
        for _, recall in evaluated.groupBy("quality").avg("right").collect()
    ] == [1, 1]


def test_classifies_unseen_texts_correctly(docs, classifier):
    assert (
        classifier.predict(docs)
        .where("doc_id >= 300 AND predicted != doc_id % 2")
        .isEmpty()
    )


def test_fit_ignores_duplicates_invalid_labels_and_row_order(
    spark, docs, labels, classifier
):
    invalid_labels = frame(
        spark, LABELS_SCHEMA, [(None, 1), (301, None), (302, 7), (9999, 0)]
    )
    retrained = QualityClassifier.fit(
        with_conflicting_columns(docs.union(docs).repartition(2), "label", "lot"),
        with_conflicting_columns(invalid_labels.union(labels).union(labels), "text"),
    )
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


@pytest.mark.parametrize(
    "bound", [{"sample_documents": 1}, {"sample_bytes": 1}], ids=str
)
def test_training_sample_is_bounded(docs, labels, bound):
    nonzero_mask = QualityClassifier.fit(docs, labels, **bound).embeddings.any(axis=1)
    assert 0 < nonzero_mask.sum() < 1000


def test_edge_case_rows(spark, classifier):
    # Only the prefix is high quality, so a correct prediction requires the full text.
    long_text = text_of(1) * 50 + text_of(0) * 5000
    rows = [(1, None), (None, ""), (2, text_of(1)), (2, text_of(1)), (3, long_text)]
    scored = classifier.predict(
        with_conflicting_columns(documents(spark, rows), "score", "predicted")
    )
    null, empty, good, duplicate, bad = (row.score for row in scored.collect())
    assert 0 <= bad < 0.5 < good == duplicate <= 1
    assert (
        null
        == empty
        == pytest.approx(1 / (1 + np.exp(classifier.bias[0] - classifier.bias[1])))
    )
    assert classifier.predict(documents(spark, [])).isEmpty()


def test_untrained_model_scores_one_half(spark, labels):
    untrained = QualityClassifier.fit(documents(spark, []), labels)
    assert collect_rows(untrained.predict(documents(spark, [(1, "a")]))) == [
        (1, "a", 0.5, 1)
    ]


def test_fit_includes_null_texts_and_conflicting_labels(spark):
    docs = documents(spark, [(1, None), (2, "")])
    labels = frame(spark, LABELS_SCHEMA, [(1, 1), (2, 1), (2, 0)])
    score = QualityClassifier.fit(docs, labels).predict(docs).first().score
    assert score == pytest.approx(0.75, abs=0.02)
