"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Each n-gram is a binary feature, scaled by its log-count ratio between good and bad texts (Wang and
Manning, 2012). A linear model with hinge loss is fitted to these vectors by dual coordinate
descent (Hsieh et al., 2008). N-grams are built from both tokens and word shapes, so that all-caps
text, repeated words and markup are also detected in out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillworks.llm.arrays import ngram_hashes, parent_indices
from tillworks.llm.learning import (
    TrainingExamples,
    SampleLimits,
    hashed_binary_features,
    sample_training_examples,
)
from tillworks.llm.text import WHITE_SPACE, split_words, text_udf, sanitize_text

FEATURE_BITS = 20
TOKEN_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4, 6)

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[[*string.ascii_uppercase.encode()]] = ord("A")
_SHAPE_OF_BYTE[[*string.digits.encode()]] = ord("0")
_REPEAT_MARKER = 1


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights (``2 ** FEATURE_BITS`` each), a bias and a calibration slope."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is good. The decision boundary is 0.5.

        A null or empty text has no n-grams and is scored by the bias alone.
        """
        return text_udf(self._scores, "double")(sanitize_text(column))

    def _scores(self, texts: pa.Array) -> pa.Array:
        feature_lists = ngram_indicators(texts)
        text_idx = parent_indices(feature_lists.offsets.to_numpy())
        features = feature_lists.values.to_numpy()
        values = self.ratios[features]
        products = np.bincount(text_idx, values * self.weights[features], len(texts))
        margins = (
            products / _smoothed_norm(np.bincount(text_idx, values**2, len(texts)))
            + self.bias
        )
        return pa.array(_sigmoid(self.slope * margins))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 10.0,
    smoothing: float = 30.0,
) -> QualityModel:
    """Train the classifier on a sample of labelled documents capped by ``limits``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good). ``cost`` is the SVM's C parameter, which
    weighs hinge loss against L2 regularisation. With no labelled documents every score is 0.5;
    with only one class, every text is assigned that class.
    """
    return fit_quality(
        sample_training_examples(docs, labels, ngram_indicators, limits),
        cost,
        smoothing,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged and including duplicates."""
    return docs.filter(model.score() >= threshold)


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed token and word-shape n-grams of each text."""
    words = split_words(texts, _TOKEN_BYTE_CLASSES)
    tokens = words.hashes()
    text_idx = parent_indices(words.bounds)
    data = np.frombuffer(words.data, np.uint8)
    shapes = (
        _SHAPE_OF_BYTE[data[words.starts]] << 8 | _SHAPE_OF_BYTE[data[words.ends - 1]]
    )
    shapes[1:][
        (tokens[1:] == tokens[:-1]) & (text_idx[1:] == text_idx[:-1])
    ] = _REPEAT_MARKER
    ngrams = []
    for values, sizes in ((tokens, TOKEN_NGRAM_SIZES), (shapes, SHAPE_NGRAM_SIZES)):
        for size in sizes:
            hashes = ngram_hashes(values, size)
            end_text_idx = text_idx[size - 1 :]
            within_text = text_idx[: len(hashes)] == end_text_idx
            ngrams.append((end_text_idx[within_text], hashes[within_text]))
    return hashed_binary_features(ngrams, FEATURE_BITS, len(texts))


def fit_quality(
    examples: TrainingExamples, cost: float, smoothing: float
) -> QualityModel:
    rows = examples.rows()
    ratios = log_count_ratios(rows, examples.labels, smoothing)
    vectors = [
        (values := ratios[row]) / _smoothed_norm(values @ values) for row in rows
    ]
    weights, bias = dual_coordinate_descent(rows, vectors, examples.labels, cost)
    margins = np.array(
        [vector @ weights[row] + bias for row, vector in zip(rows, vectors)]
    )
    return QualityModel(
        ratios, weights, bias, _fit_logistic_slope(margins, examples.labels)
    )


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    ``smoothing`` pseudo-counts are split in proportion to class size, so a rare feature's log
    ratio stays near zero regardless of class imbalance.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    neg_counts, pos_counts = counts / class_fractions + smoothing
    return np.log(pos_counts / neg_counts).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    vectors: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves exactly for one example's dual variable, which lies between 0 and ``cost``.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            sign = 1.0 if labels[i] else -1.0
            gradient = sign * (float(vectors[i] @ weights[rows[i]]) + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[rows[i]] += step * sign * vectors[i]
                bias += step * sign
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def _fit_logistic_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the sigmoid slope that minimises L2-regularised log loss, with no intercept."""
    signed_margins = np.where(labels, margins, -margins)
    slopes = np.geomspace(1, 32, 50).tolist()
    return min(
        slopes,
        key=lambda slope: np.logaddexp(0, -slope * signed_margins).sum() + slope**2 / 2,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _smoothed_norm(squared_norms: np.ndarray) -> np.ndarray:
    """Return a smoothed L2 norm: long texts scale to about unit length, weak vectors stay small."""
    return np.sqrt(squared_norms + 1)
