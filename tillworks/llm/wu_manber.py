"""Wu-Manber multi-pattern search (1994) over sequences of word IDs."""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import chain_hash, iter_matching_pairs

BLOCK = 2
# The search is vectorised over many cursors, each scanning a stripe of this many positions.
_STRIPE_SIZE = 64


@dataclass(frozen=True)
class PatternSet:
    """Distinct patterns of equal length, bucketed by the hash of their last block.

    ``shifts`` maps the hash of the block at a cursor to how far the cursor can advance without
    missing a match. Within a bucket, ``keys`` sort the patterns by the hash of their first block.
    """

    patterns: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "PatternSet":
        count, length = patterns.shape
        block_size = min(BLOCK, length)
        flat = patterns.ravel()
        offsets = np.arange(count) * length
        table_size = 1 << (16 * count).bit_length()
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for end in range(block_size, length + 1):
            shifts[
                _block_hashes(flat, offsets + end, block_size) & (table_size - 1)
            ] = (length - end)
        keys = _bucket_keys(flat, offsets + length, length)
        order = np.argsort(keys)
        return cls(patterns[order], order, keys[order], shifts)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches in ``text`` as ``(start positions, original pattern indices)``."""
        length = self.patterns.shape[1]
        ends = self._possible_ends(text)
        starts, pattern_ids = [ends[:0]], [ends[:0]]
        for end_idx, key_idx in iter_matching_pairs(
            _bucket_keys(text, ends, length), self.keys
        ):
            start = ends[end_idx] - length
            is_match = (
                text[start[:, None] + np.arange(length)] == self.patterns[key_idx]
            ).all(axis=1)
            starts.append(start[is_match])
            pattern_ids.append(self.numbers[key_idx[is_match]])
        return np.concatenate(starts), np.concatenate(pattern_ids)

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the exclusive end positions of candidate matches, where the shift is zero."""
        length = self.patterns.shape[1]
        cursors = np.arange(length, len(text) + 1, _STRIPE_SIZE)
        limits = np.minimum(cursors + _STRIPE_SIZE, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            hashes = _block_hashes(text, cursors, min(BLOCK, length))
            shifts = self.shifts[hashes & (len(self.shifts) - 1)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)


def _block_hashes(text: np.ndarray, ends: np.ndarray, block_size: int) -> np.ndarray:
    return chain_hash(*(text[ends - offset] for offset in range(block_size, 0, -1)))


def _bucket_keys(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    block_size = min(BLOCK, length)
    suffixes, prefixes = (
        _block_hashes(text, pos, block_size)
        for pos in (ends, ends - length + block_size)
    )
    return suffixes << 32 | prefixes >> 32
