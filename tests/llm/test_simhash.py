import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import brute_force
from tests.llm.corpus import (
    sort_rows,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.support import LARGE_INPUT_CONF, settings
from tillworks.llm import hamming
from tillworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tillworks.operators.components import merge_roots

UINT64_MASK = 2**64 - 1


@pytest.mark.parametrize("count", [10, 10**10])
@pytest.mark.parametrize("distance", range(8))
def test_segment_radii_cover_all_pairs_within_distance(count, distance):
    segments = hamming.plan_segments(count, distance)
    bits = [bit for shift, width, _ in segments for bit in range(shift, shift + width)]
    assert len(bits) == len(set(bits)) and max(bits) == 63
    assert sum(radius + 1 for _, _, radius in segments) > distance


@pytest.mark.parametrize(
    "tile_rows, assumed_count", [(50_000, 10), (120, 10), (900, 10**10)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, tile_rows, assumed_count
):
    rng = random.Random(7)
    fingerprints = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [fingerprints[5] ^ rng.getrandbits(24) for _ in range(250)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    plan = hamming.plan_segments(assumed_count, 4)
    monkeypatch.setattr(hamming, "plan_segments", lambda *_: plan)

    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = hamming.find_hamming_edges(df, 4, tile_rows).collect()
    endpoints = np.array([[signed.index(node) for node in edge] for edge in edges])
    roots = merge_roots(np.arange(len(fingerprints)), *endpoints.T)
    groups = {value: fingerprints[root] for value, root in zip(fingerprints, roots)}
    assert groups == brute_force.hamming_groups(fingerprints, 4)


def make_near_duplicates():
    rng = random.Random(9)
    tokens, rows = words(rng, 400), []
    for doc_id in rng.sample(range(60), 60):
        tokens[rng.randrange(400)] = "changed"
        rows.append((doc_id, " ".join(tokens)))
    dup_text = random_text(rng, 50)
    rows += [(doc_id, dup_text) for doc_id in range(100, 140)]
    return [
        *rows,
        (200, "A b\tC"),
        (201, "a B  c"),
        (202, "É"),
        (203, "é"),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("conditions", [{}, LARGE_INPUT_CONF])
def test_groups_match_brute_force(spark, conditions):
    rows = make_near_duplicates()
    with settings(spark, conditions):
        groups = near_duplicate_groups(documents(spark, rows)).collect()
    actual = [(doc_id, value & UINT64_MASK, group) for doc_id, value, group in groups]
    assert sort_rows(actual) == sort_rows(brute_force.near_duplicates(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "c"),
        (5, None),
        (6, ""),
    ]
    deduped = drop_near_duplicates(documents(spark, [*rows, (2, "other text")]))
    assert sort_rows(deduped) == sort_rows(
        documents(spark, [rows[1], rows[4], rows[5], (2, "other text")])
    )


def test_short_text_fingerprint_equals_xxhash64(spark):
    docs = documents(spark, [(1, "just three wörds")])
    assert docs.select(fingerprint() == xxhash64("text")).first()[0]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
