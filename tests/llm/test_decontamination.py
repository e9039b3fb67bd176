import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import sort_rows, documents, edge_case_documents, random_text
from tillworks.llm.decontamination import drop_contaminated, find_contamination
from tillworks.llm.wu_manber import PatternSet

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(st.integers(1, 6), st.integers(0, 10**6), st.integers(0, 400))
def test_pattern_search_matches_brute_force(length, seed, size):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (8, length)), axis=0)
    text = rng.integers(-1, 3, size)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = enumerate(brute_force.windows(text, length))
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*PatternSet.of(patterns).find(text))) == expected


def make_contaminated_corpus():
    rng = random.Random(8)
    items = [(i, random_text(rng, rng.randint(8, 40))) for i in range(8, 14)]
    items += [items[0], (20, items[1][1]), (21, "Short: item!"), (22, "?!"), (23, None)]
    items += [(None, "nameless one"), (24, "ÉCOLE")]
    rows = [
        (i, f"{random_text(rng, 30)} {text} {random_text(rng, 5)}")
        for i, (_, text) in enumerate(items)
    ]
    passage = items[2][1].split()
    rows += [(30, " ".join(passage[:9])), (31, " ".join(passage[9:12])), (32, "école")]
    rows += [
        (33, ",\n".join(passage).title()),
        (34, " ".join(text for _, text in items[:4])),
    ]
    return rows + edge_case_documents(), items


@pytest.mark.parametrize("part_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force_across_partition_sizes(spark, part_bytes):
    rows, items = make_contaminated_corpus()
    tables = documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    actual = find_contamination(*tables, part_bytes=part_bytes).drop("spans")
    expected = list(brute_force.contamination(rows, items, 10))
    assert sort_rows(actual) == sort_rows(expected)
    clean = [row for row, (_, _, hits, _) in zip(rows, expected) if not hits]
    assert sort_rows(drop_contaminated(*tables, part_bytes=part_bytes)) == sort_rows(
        documents(spark, clean)
    )


def test_spans_are_word_positions(spark):
    docs = documents(spark, [(1, "x a b a b y a-b"), (2, "a b")])
    result = find_contamination(
        docs, spark.createDataFrame([(1, "A B")], BENCHMARK_SCHEMA)
    ).collect()
    assert [list(map(tuple, row.spans)) for row in result] == [
        [(1, 5), (6, 8)],
        [(0, 2)],
    ]


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert sort_rows(result) == [(1, 2, 0, [], [])]
    items = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(documents(spark, []), items).isEmpty()
