"""Deobfuscate leetspeak (``1d10t``), spaced letters (``i d i o t``) and elongation (``idiooot``).

Text is modelled as the output of a noisy channel. Each character has a few candidates: itself,
a letter it may substitute for, or deletion. Viterbi decoding finds the path through this lattice
with the highest log-probability under a character language model, minus the channel costs.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    expand_ranges,
    find_true_runs,
)
from tillworks.llm.text import (
    concat_text_bytes,
    split_text_batches,
    text_udf,
    sanitize_text,
)

# Candidate letters for each character: digits, symbols, then Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
    },
    **{
        "8": "b",
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "€": "e",
    },
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "ѕ": "s", "ο": "o"},
}
# Characters commonly inserted between letters to obfuscate a word.
SEPARATORS = " .-_*,/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"
# Edit costs, as negative log-odds relative to leaving the character unchanged. SPACING_COST is
# negative because a separator between spaced-out letters is rarely a real word boundary.
IMITATION_COST = 1.0
SPLITTING_COST = 0.5
SPACING_COST = -1.0
STRETCH_COST, DOUBLING_COST = 1.5, 4.0

NGRAM_ORDER = 4
# The model's alphabet is a-z (with accents folded) plus these six character classes.
_LETTER, _DIGIT, _BLANK, _STOP, _JOINER, _OTHER = range(26, 32)
_SYMBOL_BITS = 5
_NUM_STATES = 1 << _SYMBOL_BITS * (NGRAM_ORDER - 1)
_PADDING = "\n" * (NGRAM_ORDER - 1)
_EPSILON_SYMBOL = -1
# Maximum lattice length. Lattices are decoded in lockstep, and longer ones are split into chunks.
_STEPS = 256


def _char_to_symbol(char: str) -> int:
    base = unicodedata.normalize("NFD", char)[0]
    if "a" <= base <= "z":
        return ord(base) - ord("a")
    class_matches = (
        char.isalpha(),
        char.isdigit(),
        char.isspace(),
        char in ".,;:!?",
        char in "-'_/",
        True,
    )
    return _LETTER + class_matches.index(True)


# Lookup tables indexed by code point. Higher code points clip to the last entry, a plain letter.
_KNOWN_CHARS = [*map(chr, range(0x3042))]
_SYMBOLS = np.array([*map(_char_to_symbol, _KNOWN_CHARS)], np.uint8)
_IS_SEPARATOR = np.array([char in SEPARATORS for char in _KNOWN_CHARS])
_SUBSTITUTION_TABLE = np.array(
    [
        [*map(ord, CHAR_SUBSTITUTIONS.get(char, "").ljust(2, "\0"))]
        for char in _KNOWN_CHARS
    ]
)
_HAS_SUBSTITUTION = _SUBSTITUTION_TABLE[:, 0] > 0


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model: a 4 MB table of log P(symbol | previous three symbols)."""

    log_probs: np.ndarray

    def restore(self, column: str = "text") -> Column:
        """Return the lowercased, deobfuscated text. Nulls become empty strings."""
        return text_udf(self.decode, "string")(sanitize_text(column))

    def decode(self, texts: pa.Array) -> pa.Array:
        chars, starts, ends = _to_code_points(texts)
        symbols = _SYMBOLS.take(chars, mode="clip")
        ngrams = _ngram_ids(symbols)
        can_substitute, deletion_costs = _channel_model(
            chars, symbols, ngrams, self.log_probs
        )
        # All paths converge NGRAM_ORDER - 1 characters after an ambiguous position, so the text
        # splits into short lattices that can be decoded independently.
        is_ambiguous = can_substitute | np.isfinite(deletion_costs)
        for _ in range(NGRAM_ORDER - 1):
            is_ambiguous |= np.roll(is_ambiguous, 1)
        span_starts, span_ends = find_true_runs(is_ambiguous)
        span_idx, chunk_idx = expand_ranges(
            np.zeros_like(span_starts), -((span_starts - span_ends) // _STEPS)
        )
        span_starts = span_starts[span_idx] + chunk_idx * _STEPS
        lengths = np.minimum(span_ends[span_idx] - span_starts, _STEPS)
        restored = chars.copy()
        for batch in slice_by_size(lengths, 1 << 16):
            _, positions = expand_ranges(
                span_starts[batch], span_starts[batch] + lengths[batch]
            )
            letters = (
                _SUBSTITUTION_TABLE.take(chars[positions], axis=0, mode="clip")
                * can_substitute[positions, None]
            )
            candidates = np.column_stack(
                [chars[positions], letters, np.full(len(positions), _EPSILON_SYMBOL)]
            )
            letter_costs = np.where(letters, IMITATION_COST, np.inf)
            costs = np.column_stack(
                [np.zeros(len(positions)), letter_costs, deletion_costs[positions]]
            )
            states = ngrams[span_starts[batch]] >> _SYMBOL_BITS
            restored[positions] = viterbi(
                candidates, costs, lengths[batch], states, self.log_probs
            )
        deleted = np.flatnonzero(restored == _EPSILON_SYMBOL)
        text = np.delete(restored, deleted).tobytes().decode("utf-32-le")
        starts, ends = (
            offsets - np.searchsorted(deleted, offsets) for offsets in (starts, ends)
        )
        return pa.array(
            [text[start:end] for start, end in zip(starts, ends)], pa.string()
        )


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character n-gram model on ``docs``. An empty corpus gives a uniform model."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_STATES << _SYMBOL_BITS, np.int64)
        for batch in split_text_batches(batches):
            counts += count_ngrams(batch["text"])
        observed = np.flatnonzero(counts)
        yield pa.record_batch([observed, counts[observed]], ["gram", "count"])

    totals = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_partition_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ngrams, counts = (column.to_numpy() for column in totals.columns)
    return fit_smoothed_model(np.bincount(ngrams, counts, _NUM_STATES << _SYMBOL_BITS))


def count_ngrams(texts: pa.Array) -> np.ndarray:
    symbols = _SYMBOLS.take(_to_code_points(texts)[0], mode="clip")
    return np.bincount(
        _ngram_ids(symbols)[len(_PADDING) :], minlength=_NUM_STATES << _SYMBOL_BITS
    )


def fit_smoothed_model(counts: np.ndarray) -> CharacterModel:
    """Fit a model with Witten-Bell interpolation, from unigrams up to ``NGRAM_ORDER``."""
    vocab_size = 1 << _SYMBOL_BITS
    probs = np.full((1, vocab_size), 1 / vocab_size)
    for context_len in range(NGRAM_ORDER):
        table = counts.reshape(-1, vocab_size**context_len, vocab_size).sum(axis=0)
        num_types = np.maximum((table > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(probs, (len(table) // len(probs), 1))
        probs = (table + num_types * backoff_probs) / (
            table.sum(axis=1, keepdims=True) + num_types
        )
    return CharacterModel(np.log(probs).astype(np.float32).ravel())


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
    log_probs: np.ndarray,
) -> np.ndarray:
    """Decode a batch of concatenated lattices and return the best path's candidate per position.

    Each position has a row of ``candidates`` and their ``costs``, which are infinite for missing
    arcs. A state is the last ``NGRAM_ORDER - 1`` symbols, and ``states`` holds the initial state
    of each lattice.
    """
    offsets = sizes_to_offsets(lengths)
    lattices = np.arange(len(lengths))
    scores = np.zeros(len(lengths))
    backpointers = []
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[lattices] > step)
        parents, arcs = np.nonzero(np.isfinite(costs[offsets[lattices[active]] + step]))
        parents = active[parents]
        lattices = lattices[parents]
        positions = offsets[lattices] + step
        chosen = candidates[positions, arcs]
        ngrams = states[parents] << _SYMBOL_BITS | _SYMBOLS.take(chosen, mode="clip")
        is_epsilon = chosen == _EPSILON_SYMBOL
        scores = (
            scores[parents]
            - costs[positions, arcs]
            + np.where(is_epsilon, 0, log_probs[ngrams])
        )
        states = np.where(is_epsilon, states[parents], ngrams % _NUM_STATES)
        # Keep the best path per (lattice, state), or the best overall at a lattice's final step.
        is_final = lengths[lattices] == step + 1
        group_keys = lattices * _NUM_STATES + np.where(is_final, 0, states)
        order = np.lexsort((-scores, group_keys))
        best = order[np.diff(group_keys[order], prepend=-1) > 0]
        lattices = lattices[best]
        states = states[best]
        scores = scores[best]
        backpointers.append(
            (
                positions[best],
                chosen[best],
                parents[best],
                np.flatnonzero(is_final[best]),
            )
        )
    decoded = np.empty(len(candidates), np.int32)
    paths = np.zeros(0, np.int64)
    for positions, chosen, parents, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        decoded[positions[paths]] = chosen[paths]
        paths = parents[paths]
    return decoded


def _channel_model(
    chars: np.ndarray, symbols: np.ndarray, ngrams: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of substitutable characters and the cost of deleting each character."""
    is_letter = symbols <= _LETTER
    can_substitute = _HAS_SUBSTITUTION.take(chars, mode="clip")
    is_separator = _IS_SEPARATOR.take(chars, mode="clip")
    is_word_char = is_letter | can_substitute
    deletion_costs = np.full(len(chars), np.inf, np.float32)

    # Allow deleting separators inside a word, and identical ones between 3+ isolated characters.
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_spacing = is_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_spacing &= np.roll(is_spacing, 2) & (chars == np.roll(chars, 2))
    is_spacing |= np.roll(is_spacing, -2)
    splits_word = (
        is_separator
        & (symbols != _BLANK)
        & np.roll(is_letter, 1)
        & np.roll(is_letter, -1)
    )
    deletion_costs[splits_word], deletion_costs[is_spacing] = (
        SPLITTING_COST,
        SPACING_COST,
    )

    # Substitutions need an adjacent letter; preserve numbers and trailing exclamation marks.
    starts, ends = find_true_runs(can_substitute | is_spacing)
    is_standalone = ~(is_letter[starts - 1] | is_letter[ends])
    idx = expand_ranges(starts[is_standalone], ends[is_standalone])[1]
    can_substitute[idx], deletion_costs[idx] = False, np.inf
    starts, ends = find_true_runs(chars == ord("!"))
    is_trailing = ~(is_word_char[ends] | is_spacing[ends])
    can_substitute[expand_ranges(starts[is_trailing], ends[is_trailing])[1]] = False

    # Treat three identical characters, or three consecutive pairs, as elongation. A single pair
    # can be collapsed only if it is unlikely under the language model.
    is_repeat = (chars == np.roll(chars, 1)) & (is_letter | can_substitute)
    idx = np.flatnonzero(is_repeat)
    deletion_costs[idx[log_probs[ngrams[idx]] < -DOUBLING_COST]] = DOUBLING_COST
    deletion_costs[idx[is_repeat[idx - 1] | is_repeat[idx + 1]]] = STRETCH_COST
    middle_pair_idx = idx[is_repeat[idx - 2] & is_repeat[idx + 2]]
    deletion_costs[middle_pair_idx[:, None] + [-2, 0, 2]] = STRETCH_COST
    return can_substitute, deletion_costs


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase, pad and concatenate texts; return the code points and start and end offsets."""
    lowered = pc.utf8_lower(texts)
    text = _PADDING + concat_text_bytes(lowered, _PADDING)[0].decode()
    offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + len(_PADDING))
    return (
        np.frombuffer(text.encode("utf-32-le"), np.int32),
        offsets[:-1] + len(_PADDING),
        offsets[1:],
    )


def _ngram_ids(symbols: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each position."""
    ngrams = np.zeros(len(symbols), np.int32)
    for lag in reversed(range(NGRAM_ORDER)):
        ngrams <<= _SYMBOL_BITS
        ngrams |= np.roll(symbols, lag)
    return ngrams
