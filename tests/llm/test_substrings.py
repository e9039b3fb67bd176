import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    sort_rows,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tillworks.llm.substrings import remove_repeated_spans
from tillworks.llm.suffix_automaton import SuffixAutomaton

STRATEGY_OPTIONS = {
    "broadcast": {"shard_passages": 100, "broadcast_shards": 10**6},
    "routed": {"broadcast_shards": 0},
    "salted": {"shard_passages": 6, "broadcast_shards": 0},
}
LETTERS = st.lists(st.sampled_from("ab"), max_size=14)


@given(
    st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4),
    LETTERS,
    st.integers(1, 5),
)
def test_automaton_spans_cover_exactly_the_repeated_windows(passages, text, size):
    counts = Counter(
        w for passage, n in passages for w in brute_force.windows(passage, size) * n
    )
    starts = [
        i
        for i, window in enumerate(brute_force.windows(text, size))
        if counts[window] > 1
    ]
    spans = SuffixAutomaton.of(passages).repeated_spans(text, size)
    expected = sorted({pos for start in starts for pos in range(start, start + size)})
    assert [pos for span in spans for pos in range(*span)] == expected


def make_corpus_with_repeats(size):
    rng = random.Random(size)
    common = words(rng, 3 * size)
    exact = random_text(rng, size)
    short = random_text(rng, size - 1)
    parts = [
        " ".join(common[rng.randrange(size) : -rng.randrange(1, size + 1)])
        for _ in range(30)
    ]
    parts += [
        exact,
        exact,
        exact.upper(),
        short,
        short,
        "la " * size,
        "lo " * (size + 1),
    ]
    parts += [f"{random_text(rng, size)}\n" * 2, " ".join(rng.choices("ab", k=300))]
    parts += [f"{short} {'é' * 70}{suffix}" for suffix in "aab"]
    texts = [
        f"{random_text(rng, rng.randint(0, 60))}\t{part} {random_text(rng, 5)}"
        for part in parts
    ]
    halves = [" ".join(common[: size // 2]), " ".join(common[size // 2 : size])]
    return list(enumerate([*texts, *halves, *[random_text(rng, 90)] * 12]))


@pytest.mark.parametrize("way", STRATEGY_OPTIONS)
@pytest.mark.parametrize("size", [5, 35])
def test_removal_matches_brute_force(spark, way, size):
    rows = make_corpus_with_repeats(size) + edge_case_documents()
    deduped = remove_repeated_spans(
        documents(spark, rows), size, " ", **STRATEGY_OPTIONS[way]
    )
    assert sort_rows(deduped.drop("spans")) == sort_rows(
        brute_force.without_repeats(rows, size)
    )


@pytest.mark.parametrize("way", ["broadcast", "salted"])
def test_removal_with_skewed_ids_matches_brute_force(spark, way):
    rng = random.Random(2)
    rows = (
        make_corpus_with_repeats(12)
        + [(None, random_text(rng, 30)) for _ in range(70)]
        + [(-1, random_text(rng, 30))] * 70
    )
    deduped = remove_repeated_spans(
        documents(spark, rows), 12, " ", **STRATEGY_OPTIONS[way]
    )
    assert sort_rows(deduped.drop("spans")) == sort_rows(
        brute_force.without_repeats(rows, 12)
    )


def test_whitespace_is_preserved_and_spans_are_maximal(spark):
    rows = [
        (1, " x\ty\na b c d\n\nz\n"),
        (2, "a b c"),
        (3, "b  c d"),
        (4, " clean\n text "),
    ]
    deduped = (
        remove_repeated_spans(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped] == [" x\ty\n\nz\n", "", "", " clean\n text "]
    assert [list(map(tuple, row.spans)) for row in deduped] == [
        [(2, 6)],
        [(0, 3)],
        [(0, 3)],
        [],
    ]


@pytest.mark.parametrize("way", ["broadcast", "routed"])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_tables_and_null_text(spark, way, rows):
    deduped = remove_repeated_spans(documents(spark, rows), **STRATEGY_OPTIONS[way])
    assert sort_rows(deduped) == [(1, 0, 0, [], "")] * len(rows)
