"""Validate the queries on the sample tables against brute-force results or held-out labels."""

import zlib

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import sort_rows, stored
from tests.llm.test_packing import reference_token_ids, tokenizer_file
from tillworks.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def rows(folder):
    return stored(folder, "documents", "doc_id", "text")


def test_document_shards(spark, data_root):
    shards = queries.document_shards(spark, f"{data_root}/sf0.1").toPandas()
    rows = stored(f"{data_root}/sf0.1", "documents", "doc_id", "text")
    assert sorted(zip(shards.doc_id, shards.n_bytes)) == [
        (i, len(t.encode())) for i, t in rows
    ]
    assert shards.groupby("shard").n_bytes.sum().max() <= queries.SHARD_BYTES
    assert set(shards.hash_prefix) == {"0", "1"}


@pytest.mark.parametrize(
    "query, label, folds, fold, least_f1",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.88),
        (queries.quality_scores, "quality", 3, 1, 0.995),
    ],
)
def test_classifiers_on_held_out_labels(
    spark, data_root, query, label, folds, fold, least_f1
):
    scores = query(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in scores
    )
    labels = dict(stored(f"{data_root}/sf0.1", "labels", "doc_id", label))
    eval_pairs = [
        (pred, labels[i]) for i, held_out, _, pred in scores if held_out and i in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / np.sum(eval_pairs) >= least_f1


def test_secret_findings(spark, folder, rows):
    def summarize_secrets(text):
        spans = brute_force.find_strong_secrets(text, whole=True)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(",".join("%s:%d:%d" % span for span in spans))

    actual = queries.secret_findings(spark, folder).drop("spans", "n_credentials")
    assert sort_rows(actual) == sort_rows(
        (doc_id, *summarize_secrets(text)) for doc_id, text in rows
    )


def test_packed_pieces(spark, folder, rows):
    encoded = reference_token_ids([text for _, text in rows], tokenizer_file())
    token_ids = {
        doc_id: np.array([*ids, 1], "<u4") for (doc_id, _), ids in zip(rows, encoded)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)


def test_benchmark_contamination(spark, folder, rows):
    matches = brute_force.contamination(
        rows, stored(folder, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (i, n, hit, len(ids), sha256(",".join(ids)), hit > 0)
        for i, n, hit, ids in matches
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.benchmark_contamination(spark, folder)) == sort_rows(
        expected
    )


def test_repeated_passage_removal(spark, folder, rows):
    expected = [
        (*counts, sha256(text))
        for *counts, text in brute_force.without_repeats(rows, 35)
    ]
    assert sort_rows(queries.repeated_passage_removal(spark, folder)) == sort_rows(
        expected
    )


def test_embedding_neighbours_have_full_recall(spark, folder):
    vectors = stored(folder, "embeddings", "vec_id", "embedding")
    expected = brute_force.exact_nearest_neighbours(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert sort_rows(queries.embedding_neighbours(spark, folder)) == sort_rows(expected)


def test_simhash_groups(spark, folder, rows):
    groups = brute_force.near_duplicates(rows)
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert sort_rows(queries.simhash_groups(spark, folder)) == sort_rows(expected)
