import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, edge_case_documents, random_text, words
from tillworks.llm import deobfuscation
from tillworks.llm.learning import SampleLimits, sample_training_examples
from tillworks.llm.toxicity import term_indicators, train_toxicity_model

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "moron", "trash"]
LABELS_SCHEMA = "doc_id bigint, label int"


def labelled_rows(count):
    rng = random.Random(5)
    for doc_id in range(count):
        tokens = words(rng, rng.randint(20, 200)) + rng.choices(
            INSULTS, k=2 * (doc_id % 4 == 0)
        )
        rng.shuffle(tokens)
        yield doc_id, " ".join(tokens) + "."


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (3, 7),
    ]
    docs_df = documents(spark, list(labelled_rows(800)))
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("ba 1d10t ke", "ba idiot ke"),
        ("L0$3R!!", "loser!!"),
        ("ba m o r o n ke", "ba moron ke"),
        ("s.t.u.p.i.d", "stupid"),
        ("traaaaassssh", "trash"),
        ("t r 4 s h", "trash"),
        ("mmoorroonn", "moron"),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        ("m\N{CYRILLIC SMALL LETTER O}ron", "moron"),
        ("bake 2024, 1 2 3", "bake 2024, 1 2 3"),
        ("", ""),
    ],
)
def test_decode_restores_obfuscated_text(model, disguised, restored):
    texts = pa.array(["ba", disguised, "ke"])
    assert model.characters.decode(texts).to_pylist() == ["ba", restored, "ke"]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    log_probs = -5 * rng.random(32**4)
    lengths = np.array([6, 1, 5])
    candidates = rng.integers(ord("a"), ord("z") + 1, (lengths.sum(), 3))
    candidates[:, 2] = -1
    costs = rng.random(candidates.shape) * [1, 1, 5]
    states = rng.integers(0, 32**3, len(lengths))
    costs[::4, 1] = np.inf

    def score_path(state, positions, arcs):
        total = 0.0
        for pos, arc in zip(positions, arcs):
            total -= costs[pos, arc]
            if candidates[pos, arc] >= 0:
                ngram = state * 32 + candidates[pos, arc] - ord("a")
                total = total + log_probs[ngram]
                state = ngram % 32**3
        return total

    expected = []
    for state, positions in zip(
        states, np.split(np.arange(len(costs)), lengths.cumsum())
    ):
        paths = itertools.product(range(3), repeat=len(positions))
        expected += list(
            candidates[
                positions, max(paths, key=lambda p: score_path(state, positions, p))
            ]
        )
    assert (
        list(deobfuscation.viterbi(candidates, costs, lengths, states, log_probs))
        == expected
    )


def test_character_model_is_trained_on_all_documents(model):
    counts = deobfuscation.count_ngrams(
        pa.array([text for _, text in labelled_rows(800)])
    )
    expected = deobfuscation.fit_smoothed_model(counts).log_probs
    assert np.allclose(model.characters.log_probs, expected)
    assert np.allclose(np.exp(expected).reshape(-1, 32).sum(axis=1), 1, atol=1e-4)


def test_detects_held_out_and_obfuscated_insults_at_any_position(spark, model):
    rng = random.Random(6)
    rows = list(labelled_rows(800))[400:]
    rows += [(1000, f"{random_text(rng, 20_000)} 1d10t"), (1004, "s t u p i d")]
    rows += [(1001, random_text(rng, 20_000))]
    scores = documents(spark, rows).select("doc_id", model.score()).collect()
    assert [i for i, score in scores if (score >= 0.3) != (i % 4 == 0)] == []


def test_scores_and_deobfuscates_edge_case_documents(spark, model):
    docs_df = documents(spark, edge_case_documents())
    results = docs_df.select(
        "text", model.score(), model.characters.restore()
    ).collect()
    assert len(results) == len(edge_case_documents())
    assert all(0 <= score < 0.3 for _, score, _ in results)
    empty_text_results = [
        (score, restored) for text, score, restored in results if not text
    ]
    assert empty_text_results == [(pytest.approx(model.leak), "")] * 3


def test_empty_training_set_gives_neutral_score(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert documents(spark, []).select(model.score()).collect() == []
    assert documents(spark, [(1, "1d10t")]).select(model.score()).first()[0] == 0.5


@pytest.mark.parametrize(
    "bound, size", [(SampleLimits(7, 10**6), 7), (SampleLimits(99, 55), 5)]
)
def test_training_sample_is_bounded_and_deduplicated(spark, bound, size):
    docs_df = documents(spark, [(i, f"word{i % 20:06d}") for i in range(100)])
    labels_df = spark.createDataFrame([(i, 1) for i in range(100)], LABELS_SCHEMA)
    rows = sample_training_examples(docs_df, labels_df, term_indicators, bound).rows()
    assert len(rows) == len(set(map(tuple, rows))) == size
