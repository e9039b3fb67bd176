import random

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, documents, edge_case_documents, words
from tillworks.llm import quality

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word for word in tokens for _ in range(5)),
]


def labelled_rows(count):
    rng = random.Random(2)
    for doc_id in range(count):
        format_text = rng.choice(TEXT_CORRUPTIONS) if doc_id % 5 == 0 else " ".join
        yield doc_id, format_text(words(rng, rng.randint(30, 300)))


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame(
        [(i, int(i % 5 > 0)) for i in range(200)], LABELS_SCHEMA
    )
    return quality.train_quality_model(
        documents(spark, list(labelled_rows(400))), labels
    )


def test_classifies_held_out_documents_correctly(spark, model):
    docs = documents(spark, list(labelled_rows(400))[200:])
    assert sort_rows(quality.filter_by_quality(docs, model)) == sort_rows(
        docs.filter("doc_id % 5 > 0")
    )


def test_scores_edge_case_documents(spark, model):
    scores = (
        documents(spark, edge_case_documents()).select("text", model.score()).collect()
    )
    assert len(scores) == len(edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    bias_only_score = pytest.approx(1 / (1 + np.exp(-model.slope * model.bias)))
    assert [score for text, score in scores if not text] == [bias_only_score] * 3


@pytest.mark.parametrize(
    "labels, side", [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_training_handles_single_class_or_empty_labels(spark, labels, side):
    docs = documents(spark, list(labelled_rows(6)))
    model = quality.train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert {
        np.sign(score - 0.5) for (score,) in docs.select(model.score()).collect()
    } == {side}
    assert quality.filter_by_quality(documents(spark, []), model).isEmpty()


def test_log_count_ratios_are_normalized_per_class():
    rows = [np.array(row) for row in ([0, 1], [0, 1], [1, 2])]
    ratios = quality.log_count_ratios(
        rows, np.array([True, True, False]), smoothing=1.0
    )
    positive = np.array([2, 2, 0, 0]) / (5 / 8) + 1
    negative = np.array([0, 1, 1, 0]) / (3 / 8) + 1
    assert ratios[:4] == pytest.approx(np.log(positive / negative))


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = points @ [1, -2, 0] + rng.normal(size=80) > 0.5
    rows = [np.arange(3)] * len(points)
    weights, bias = quality.dual_coordinate_descent(
        rows, list(points), labels, 0.5, 1e-5, 2000
    )

    def objective(solution):
        margins = np.where(labels, 1, -1) * (points @ solution[:3] + solution[3])
        return solution @ solution / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    fitted = np.append(weights[:3], bias)
    perturbed = fitted + rng.normal(scale=0.02, size=(500, 4))
    assert objective(fitted) <= min(map(objective, perturbed)) + 1e-4
