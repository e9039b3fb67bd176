"""Pack documents into full training sequences with balanced compute cost.

Attention is quadratic in document length, so equally full sequences can vary widely in cost, and
a training step waits for its slowest sequence. Pieces are therefore assigned greedily, longest
first, to the lowest-cost sequence with enough remaining capacity.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently.
Heavily duplicated rows are salted across pools to avoid skew. The result depends only on the
documents, not on how the input is partitioned.
"""

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.crowds import find_skewed_ids, salt_skewed_rows
from tillworks.llm.text import split_text_batches, sanitize_text
from tillworks.llm.tokens import Encoder

_PIECE_SCHEMA = "doc_id {}, start bigint, doc_tokens bigint, tokens binary"
_PACKED_SCHEMA = (
    f"{_PIECE_SCHEMA}, length bigint, sequence_id bigint, offset bigint, cost double"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece, in units of one token's pass through the dense layers.

    A layer with hidden size ``d`` takes about ``24 n d^2 + 4 n^2 d`` operations for ``n`` tokens.
    The default assumes a hidden size of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. All
    rows are packed, including duplicates and rows with a null id. Returns one row per piece with
    ``doc_id``, ``start`` within the document's ``doc_tokens``, ``length``, ``tokens``
    (little-endian uint32 ids), ``sequence_id``, ``offset`` within that sequence, and ``cost``.

    Each pool holds about ``pool_bytes`` of text and needs less than one sequence of padding.
    ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    # Shuffle token ids in the smallest dtype that fits: two bytes where the vocabulary allows.
    token_dtype = np.min_scalar_type(max(Encoder(tokenizer_json).id_limit - 1, end_id))
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # Add a fixed overhead per row, otherwise a pool could hold any number of empty texts.
    num_pools = (
        texts.select(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // pool_bytes + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        for batch in split_text_batches(batches):
            encoded = [np.append(ids, end_id) for ids in encoder.encode(batch["text"])]
            pieces = [
                (
                    row,
                    start,
                    len(ids),
                    ids[start : start + capacity].astype(token_dtype).tobytes(),
                )
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids), capacity)
            ]
            rows, *columns = map(pa.array, zip(*pieces))
            doc_keys = batch.select(["salt", "doc_id"]).take(rows)
            names = [*doc_keys.column_names, "start", "doc_tokens", "tokens"]
            yield pa.record_batch([*doc_keys.columns, *columns], names)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
        ids = [
            np.frombuffer(tokens, token_dtype).astype("<u4")
            for tokens in pool["tokens"].to_pylist()
        ]
        placements = bin_pack_pieces([len(piece) for piece in ids], capacity, cost)
        tokens = [
            ids[row][start : start + size].tobytes()
            for row, start, size, _, _ in placements
        ]
        rows, starts, lengths, sequences, offsets = np.array(placements).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(rows),
                "start": pool["start"].to_numpy()[rows] + starts,
                "doc_tokens": pool["doc_tokens"].take(rows),
                "tokens": pa.array(tokens, pa.binary()),
                "length": lengths,
                "sequence_id": sequences * num_pools + key[0].as_py(),
                "offset": offsets,
                "cost": cost(lengths.astype(float)),
            }
        )

    salted = salt_skewed_rows(texts, find_skewed_ids(docs)).select("salt", "row.*")
    pieces = salted.mapInArrow(
        tokenize_and_split, f"salt bigint, {_PIECE_SCHEMA.format(id_type)}"
    )
    piece_hash = xxhash64("doc_id", "start", "tokens", "salt")
    pieces = pieces.withColumn("pool", pmod(piece_hash, num_pools)).drop("salt")
    return pieces.groupBy("pool").applyInArrow(
        pack_pool, _PACKED_SCHEMA.format(id_type)
    )


def bin_pack_pieces(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> list[tuple[int, ...]]:
    """Pack pieces into the minimum number of sequences.

    Returns ``(piece, start, length, sequence, offset)`` tuples, with ``start`` relative to the
    piece. A piece that fits nowhere is split to fill the largest gap, and the remainder is
    requeued by length.
    """
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths are non-increasing, so a sequence with room for one piece can fit any later piece.
    usage_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap, placements = [], []
    while pending:
        neg_length, piece, start = heapq.heappop(pending)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (total_cost, used_tokens, sequence))
        if cost_heap:
            total_cost, used_tokens, sequence = heapq.heappop(cost_heap)
        else:
            used_tokens, total_cost, sequence = heapq.heappop(usage_heap)
            length = capacity - used_tokens
            heapq.heappush(pending, (neg_length + length, piece, start + length))
        placements.append((piece, start, length, sequence, used_tokens))
        heapq.heappush(
            usage_heap, (used_tokens + length, total_cost + cost(length), sequence)
        )
    return placements


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and piece ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "tokens"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n")
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n") == 1, col("n")).otherwise(capacity).cast("int")
    padded = rpad(tokens, padded_length * 4, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id", padded.alias("tokens"), col("pieces.length").alias("lengths")
    )
