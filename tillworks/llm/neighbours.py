"""Exact nearest neighbour search by inner product, using a block matrix join on quantised vectors.

Queries and vectors are hash-partitioned into blocks, and each pair of blocks (a tile) is handled
by one task. Multiplying the int8 codes approximates every score within a known error bound. All
pairs that could still reach the top k are then rescored in double precision, so recall is 1.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

# Maximum number of scores, or vector components of candidate pairs, a task processes at once.
_MAX_VALUES_PER_BATCH = 1 << 20
_TILE_KEYS = ["dimension", "query_block", "data_block"]
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, values_per_block: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Both inputs have an integer ``vec_id`` and an ``embedding``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query
    never matches its own id. Only vectors of the same dimension are compared.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows with the same id and dimension are deduplicated to the lexicographically
    smallest vector. Each block holds about ``values_per_block`` components.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    num_query_blocks, num_data_blocks = (
        (df.select(F.sum("dimension")).first()[0] or 0) // values_per_block + 1
        for df in (queries, vectors)
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = {
        "query_block": num_query_blocks,
        "data_block": max(num_data_blocks, parallelism // num_query_blocks),
    }

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        deduplicated = df.groupBy("vec_id", "dimension").agg(
            F.min("embedding").alias("embedding")
        )
        with_block = deduplicated.withColumn(
            block_col, pmod(F.hash("vec_id"), num_blocks[block_col])
        )
        other_block_ids = explode(
            sequence(lit(0), lit(num_blocks[other_block_col] - 1))
        )
        return with_block.withColumn(other_block_col, other_block_ids).groupBy(
            _TILE_KEYS
        )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(data_block):
            return _SCORES_SCHEMA.empty_table()
        matches = _search_tile(
            _Block.of(query_block), _Block.of(data_block, copies=k + 1), k
        )
        return pa.Table.from_batches(matches, _SCORES_SCHEMA)

    def merge_tile_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = _SCORES_SCHEMA.insert(1, pa.field("rank", pa.int32()))
        for rows in batched(_merge_top_k(batches, k), 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return (
        group_by_tile(queries, "query_block", "data_block")
        .cogroup(group_by_tile(vectors, "data_block", "query_block"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score double")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            merge_tile_results, "query_id bigint, rank int, vec_id bigint, score double"
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimension")
    )


@dataclass(frozen=True)
class _Block:
    """A block of int8-quantised vectors, where ``vector = scale * (codes + residual)``.

    ``errors`` holds the L2 norms of the residuals, and ``norms`` those of the codes.
    """

    ids: np.ndarray
    vectors: np.ndarray
    scales: np.ndarray
    codes: np.ndarray
    errors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, copies: int | None = None) -> "_Block":
        """Quantise the vectors in ``table``.

        If ``copies`` is set, keep only that many of each identical vector, lowest ids first, since
        the rest can never reach the top k.
        """
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        vectors = (
            table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        vectors = vectors.reshape(len(ids), -1)
        if copies:
            _, group_ids = np.unique(
                vectors.view(f"V{vectors.strides[0]}")[:, 0], return_inverse=True
            )
            order = np.argsort(group_ids, kind="stable")
            keep_idx = order[_ranks_within_groups(group_ids[order]) < copies]
            ids, vectors = ids[keep_idx], vectors[keep_idx]
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / max_abs * 127
        codes = np.rint(scaled)
        errors, norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (scaled - codes, codes)
        )
        # Widen the error bound slightly to cover rounding in the double-precision sums.
        return cls(
            ids,
            vectors,
            max_abs[:, 0] / 127,
            codes.astype(np.int8),
            errors + 1e-6,
            norms,
        )


def _search_tile(queries: _Block, data: _Block, k: int) -> Iterator[pa.RecordBatch]:
    dimension = data.codes.shape[1]
    # Multiply as floats to use BLAS. Integer products are exact in float32 while below 2^24.
    dtype = np.float32 if dimension * 127**2 < 1 << 24 else np.float64
    data_codes = data.codes.astype(dtype).T
    for batch in _batch_slices(len(queries.ids), len(data.ids)):
        products = queries.codes[batch].astype(dtype) @ data_codes
        # Cauchy-Schwarz error bound. The query's scale is omitted as it does not affect ranking.
        error_bounds = np.outer(queries.errors[batch], data.norms + data.errors)
        error_bounds += np.outer(queries.norms[batch], data.errors)
        not_self = queries.ids[batch, None] != data.ids
        lower_bounds = np.where(
            not_self, (products - error_bounds) * data.scales, -np.inf
        )
        kth = -min(k, len(data.ids))
        thresholds = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
        query_idx, data_idx = np.nonzero(
            not_self & ((products + error_bounds) * data.scales >= thresholds)
        )
        query_idx += batch.start
        scores = np.empty(len(query_idx))
        for pairs in _batch_slices(len(query_idx), dimension):
            terms = queries.vectors[query_idx[pairs]] * data.vectors[data_idx[pairs]]
            # Sum strictly left to right so identical vectors get identical scores in every tile.
            scores[pairs] = np.cumsum(terms, axis=1)[:, -1]
        order = np.lexsort((data.ids[data_idx], -scores, query_idx))
        top_k = order[_ranks_within_groups(query_idx[order]) < k]
        columns = [
            queries.ids[query_idx[top_k]],
            data.ids[data_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, schema=_SCORES_SCHEMA)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge per-tile results into each query's global top ``k`` using a bounded heap."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for query_id, candidates in groupby(rows, itemgetter(0)):
        top_k = heapq.nsmallest(
            k, ((-score, vec_id) for _, vec_id, score in candidates)
        )
        for rank, (neg_score, vec_id) in enumerate(top_k, 1):
            yield query_id, rank, vec_id, -neg_score


def _batch_slices(num_rows: int, values_per_row: int) -> Iterator[slice]:
    batch_size = max(_MAX_VALUES_PER_BATCH // values_per_row, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _ranks_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal values."""
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
