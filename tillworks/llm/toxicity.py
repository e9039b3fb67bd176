"""Toxicity scoring for text that is first normalised by ``deobfuscation``.

A few words can make a text toxic regardless of its length, so the deobfuscated text is scored with
a noisy-OR model: each word or word stem has its own probability of making a text toxic. These
probabilities are learned from document-level labels. There is no fixed word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillworks.llm.arrays import chain_hash, parent_indices
from tillworks.llm.deobfuscation import CharacterModel, train_character_model
from tillworks.llm.learning import (
    TrainingExamples,
    SampleLimits,
    hashed_binary_features,
    sample_training_examples,
)
from tillworks.llm.text import LETTERS_AND_DIGITS, split_words, text_udf, sanitize_text

FEATURE_BITS = 22
STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, probabilities for ``2 ** FEATURE_BITS`` hashed terms, and a base rate."""

    characters: CharacterModel
    chances: np.ndarray
    leak: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text scores ``leak``."""
        return text_udf(self._scores, "double")(sanitize_text(column))

    def _scores(self, texts: pa.Array) -> pa.Array:
        terms = term_indicators(self.characters.decode(texts))
        log_nontoxic = np.log1p(-self.chances[terms.values.to_numpy()])
        log_sums = np.bincount(
            parent_indices(terms.offsets.to_numpy()), log_nontoxic, len(texts)
        )
        return pa.array(1 - (1 - self.leak) * np.exp(log_sums))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the scorer on a sample capped by ``limits``.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). With no labelled documents
    every score is 0.5; with no toxic documents every score is near 0.
    """
    char_model = train_character_model(docs)
    examples = sample_training_examples(
        docs, labels, lambda texts: term_indicators(char_model.decode(texts)), limits
    )
    return ToxicityModel(char_model, *fit_noisy_or(examples))


def term_indicators(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed words and stems. Stems cover unseen inflections."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    doc_indices = parent_indices(words.bounds)
    byte_windows = np.ndarray(len(words.data), "<u8", words.data + bytes(8), strides=1)
    prefixes = byte_windows[words.starts]
    terms = [(doc_indices, words.hashes())]
    for size in STEM_BYTES:
        has_stem = words.ends - words.starts >= size
        terms.append(
            (
                doc_indices[has_stem],
                chain_hash(prefixes[has_stem] & ((1 << 8 * size) - 1)),
            )
        )
    return hashed_binary_features(terms, FEATURE_BITS, len(texts))


def fit_noisy_or(
    examples: TrainingExamples, smoothing: float = 1.5, iterations: int = 40
) -> tuple[np.ndarray, float]:
    """Fit the term probabilities and the leak probability by expectation-maximisation.

    The leak accounts for texts without a toxic term. Responsibility for a toxic text is split among
    its terms by their current probabilities, so a word that only co-occurs with an insult quickly
    drops towards zero. ``smoothing`` is a pseudo-count of non-toxic texts added to every term.
    """
    sizes = np.diff(examples.bounds)
    doc_indices = np.repeat(np.arange(examples.labels.sum()), sizes[examples.labels])
    toxic_doc_features = examples.features[np.repeat(examples.labels, sizes)]
    candidates, terms = np.unique(toxic_doc_features, return_inverse=True)
    doc_freq = np.zeros(1 << FEATURE_BITS, np.int32)
    for row in examples.rows():
        doc_freq[row] += 1
    probs = np.full(len(candidates), 0.001)
    leak = 0.01
    for _ in range(iterations):
        log_nontoxic = np.bincount(
            doc_indices, np.log1p(-probs)[terms], examples.labels.sum()
        )
        weights = -1 / np.expm1(log_nontoxic + np.log1p(-leak))
        probs *= np.bincount(terms, weights[doc_indices], len(candidates)) / (
            doc_freq[candidates] + smoothing
        )
        leak = (leak * weights.sum() + 0.5) / (len(sizes) + 1)
    prob_table = np.zeros(1 << FEATURE_BITS, np.float32)
    prob_table[candidates] = probs
    return prob_table, float(leak)
