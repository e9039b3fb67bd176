"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints are split into segments, each with its own hash table (Norouzi et al., 2012). Two
fingerprints within the distance must nearly match in at least one segment, so it is enough to
probe a small Hamming ball around each segment and verify the full distance of each candidate.

Each table is partitioned into cells by the prefix bits of its segment. Spark enumerates flips of
the prefix bits and each task enumerates the rest, so candidate pairs are never shuffled.
"""

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.llm.arrays import iter_matching_pairs
from tillworks.operators.components import merge_roots
from tillworks.operators.joins import lookup
from tillworks.session import materialize_as_parquet


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int


def plan_segments(num_rows: int, max_distance: int) -> list[Segment]:
    """Choose a two- or three-segment split, whichever is cheaper for ``num_rows`` fingerprints.

    The sum of ``radius + 1`` over the segments exceeds ``max_distance``, so every matching pair is
    within the radius of at least one segment.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        bounds = [
            64 * (num_segments - i) // num_segments for i in range(num_segments + 1)
        ]
        radii = [(max_distance - i) // num_segments for i in range(num_segments)]
        segments = (
            Segment(low, high - low, r)
            for high, low, r in zip(bounds, bounds[1:], radii)
        )
        return [segment for segment in segments if segment.radius >= 0]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            _hamming_ball_size(bits, r) * (1 + num_rows / 2**bits)
            for _, bits, r in segments
        )

    return min(build_segments(2), build_segments(3), key=estimate_cost)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 50_000
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Each task
    returns a spanning forest of its matches rather than all pairs. A cell with more than
    ``tile_rows`` rows is split into slices, and each pair of slices (a tile) is a separate task.
    """
    num_rows = fingerprints.count()
    segments = plan_segments(num_rows, max_distance)
    radius = segments[0].radius
    min_width = min(segment.width for segment in segments)
    # Use the fewest cells that keep the largest within half a tile, assuming uniform fingerprints.
    max_cell_rows = {
        bits: num_rows * _hamming_ball_size(bits, radius) / 2**bits
        for bits in range(min_width)
    }
    cell_bits = min(
        (bits for bits in max_cell_rows if max_cell_rows[bits] <= tile_rows / 2),
        default=min_width,
    )

    def find_tile_edges(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        values = np.sort(tile["fingerprint"].to_numpy())
        segment = segments[key[0].as_py()]
        cell = key[1].as_py()
        roots = _search_cell(
            values.view(np.uint64), segment, cell, cell_bits, max_distance
        )
        has_parent = roots != np.arange(len(values))
        return pa.table({"a": values[roots[has_parent]], "b": values[has_parent]})

    tiles = _replicate_to_tiles(
        _assign_cells(fingerprints, segments, cell_bits), tile_rows
    )
    return tiles.groupBy("segment", "cell", "low", "high").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )


def _assign_cells(
    fingerprints: DataFrame, segments: list[Segment], cell_bits: int
) -> DataFrame:
    """Per segment, assign each fingerprint to its own cell and higher cells in its Hamming ball."""
    probes = [
        [segment_idx, segment.shift + segment.width - cell_bits, flip_mask]
        for segment_idx, segment in enumerate(segments)
        for flip_mask in _hamming_ball_masks(cell_bits, segment.radius)
    ]
    segment_idx, shift, flip_mask = (col("visit")[i] for i in range(3))
    shifted = call_function("shiftrightunsigned", col("fingerprint"), shift.cast("int"))
    home_cell = shifted.bitwiseAND((1 << cell_bits) - 1)
    return (
        fingerprints.select("fingerprint", explode(lit(probes)).alias("visit"))
        .filter(home_cell.bitwiseXOR(flip_mask) >= home_cell)
        .select(
            segment_idx.alias("segment"),
            home_cell.bitwiseXOR(flip_mask).alias("cell"),
            "fingerprint",
        )
    )


def _replicate_to_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row to every tile (slice pair ``low``, ``high``) that includes its slice."""
    slice_counts = cells.groupBy("segment", "cell").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    joined = lookup(
        cells,
        materialize_as_parquet(slice_counts.filter(col("slices") > 1)),
        ["segment", "cell"],
    )
    num_slices = coalesce("slices", lit(1))
    row_slice = pmod(xxhash64("fingerprint"), num_slices)
    other_slice = col("other")
    tile_cols = least(row_slice, other_slice).alias("low"), greatest(
        row_slice, other_slice
    ).alias("high")
    return (
        joined.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .filter((row_slice != other_slice) | (num_slices == 1))
        .select("segment", "cell", *tile_cols, "fingerprint")
    )


def _search_cell(
    fingerprints: np.ndarray,
    segment: Segment,
    cell: int,
    cell_bits: int,
    max_distance: int,
) -> np.ndarray:
    """Return each fingerprint's component root (lowest index) from this cell's verified matches."""
    suffix_bits = segment.width - cell_bits
    values = fingerprints >> segment.shift & ((1 << segment.width) - 1)
    suffixes = values & ((1 << suffix_bits) - 1)
    prefix_distances = np.bitwise_count(values >> suffix_bits ^ cell)
    order = np.argsort(suffixes)
    build_rows = order[prefix_distances[order] == 0]
    build_keys = suffixes[build_rows]
    roots = np.arange(len(fingerprints))
    for flip_mask in _hamming_ball_masks(suffix_bits, segment.radius):
        probe_rows = order[
            prefix_distances[order] + flip_mask.bit_count() <= segment.radius
        ]
        for probe_idx, build_idx in iter_matching_pairs(
            suffixes[probe_rows] ^ flip_mask, build_keys
        ):
            left = probe_rows[probe_idx]
            right = build_rows[build_idx]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = merge_roots(roots, left[is_match], right[is_match])
    return roots


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    single_bit_masks = [1 << bit for bit in range(bits)]
    return [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(single_bit_masks, size)
    ]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, size) for size in range(radius + 1))
