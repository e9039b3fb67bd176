import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import sort_rows, documents, edge_case_documents, random_text
from tillworks.llm.packing import (
    AttentionCost,
    assemble_sequences,
    bin_pack_pieces,
    pack_documents,
)
from tillworks.llm.tokens import Encoder


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    whitespace = "   \n\t\r\x1c\x1f\x85\xa0\N{EM SPACE}\N{MONGOLIAN VOWEL SEPARATOR}"
    fragments = [*whitespace, *".,@[é×ÿ字🙂1'aZ", "'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = Encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    encoded = encoder.encode(pa.array(texts[:1500])) + encoder.encode(
        pa.array(texts[1500:])
    )
    assert [ids.tolist() for ids in encoded] == reference_token_ids(
        texts, tokenizer_file(name)
    )


@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 0.25)
    n_sequences = -(-sum(lengths) // 32)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for piece, start, length, sequence, offset in bin_pack_pieces(lengths, 32, cost):
        assert (
            remaining[piece] == lengths[piece] - start == max(remaining)
            and offset == used[sequence]
        )
        candidate_costs = [
            costs[i] for i in range(n_sequences) if used[i] + remaining[piece] <= 32
        ]
        if candidate_costs:
            assert (length, costs[sequence]) == (remaining[piece], min(candidate_costs))
        else:
            assert length == 32 - min(used)
        used[sequence] += length
        costs[sequence] += cost(length)
        remaining[piece] -= length
    assert max(used) <= 32 and not any(remaining)


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (i, random_text(rng, rng.randint(1, 150))) for i in range(200)
    ] + edge_case_documents()
    options = {"end_id": 1, "capacity": 256, "pool_bytes": 300_000}
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file(), **options
    ).collect()
    reordered = documents(spark, rows[::-1]).repartition(5)
    assert sort_rows(pieces) == sort_rows(
        pack_documents(reordered, tokenizer_file(), **options)
    )

    encoded = reference_token_ids([text or "" for _, text in rows], tokenizer_file())
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.tokens, "<u4").tolist(), piece.start)
    ) == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in zip(rows, encoded)
        for token in enumerate([*ids, 1])
    )
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, 4 * piece.length) == (
            seq_lengths[piece.sequence_id],
            len(piece.tokens),
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 256 and seq_lengths.total() > 0.99 * 256 * len(
        seq_lengths
    )


def test_heavily_duplicated_rows_are_distributed_across_pools(spark):
    # With 64 bytes of overhead per row, this input needs ten pools.
    rows, n_pools = [(7, "a b c d")] * 1000, 10
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file(), 1, 50, pool_bytes=7200
    )
    pieces = pieces.collect()
    assert [(piece.doc_id, piece.start, piece.length) for piece in pieces] == [
        (7, 0, 5)
    ] * 1000
    assert max(Counter(piece.sequence_id % n_pools for piece in pieces).values()) < 150


@pytest.mark.parametrize("text, size", [("a b", 4), ("a b c", 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, size):
    pieces = pack_documents(
        documents(spark, [(1, None), (2, text)]), tokenizer_file(), 1, 16
    )
    (sequence,) = assemble_sequences(pieces, pad_id=70_000, capacity=16).collect()
    ids = [*reference_token_ids([text], tokenizer_file())[0], 1, 1]
    assert np.frombuffer(sequence.tokens, "<u4").tolist() == ids + [70_000] * (
        size - len(ids)
    )
    assert sequence.lengths == [len(ids) - 1, 1]


def test_empty_table_has_no_pieces(spark):
    assert pack_documents(documents(spark, []), tokenizer_file(), 1).isEmpty()
