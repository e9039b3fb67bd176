"""Exact substring deduplication: remove long repeated passages using suffix automata.

The corpus is matched against itself. It is partitioned into shards of bounded size, a suffix
automaton is built per shard, and texts are streamed through them to compute matching statistics.

The partitioning keeps the cost linear. Each word window has an *anchor* (a minimizer): its n-gram
with the lowest hash, so equal windows have equal anchors. Adjacent windows that share an anchor
form a passage, and the anchor is the passage's shard key. An anchor that occurs once cannot be part
of a repeat, so most text is never sent to a shard, and a window can match in only one shard.
"""

import marshal
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, struct, when
from xxhash import xxh3_128_digest

from tillworks.llm.arrays import (
    SPANS_SCHEMA,
    chain_hash,
    coverage_mask,
    expand_ranges,
    ngram_hashes,
    group_into_lists,
    parent_indices,
    mask_to_spans,
)
from tillworks.llm.crowds import find_skewed_ids, salt_skewed_rows
from tillworks.llm.suffix_automaton import SuffixAutomaton
from tillworks.llm.text import (
    TokenizedTexts,
    row_key,
    split_words,
    split_text_batches,
    text_udf,
    sanitize_text,
)
from tillworks.session import materialize_as_parquet

ANCHOR_WORDS = 8

_LONG_WORD_PATTERN = r"[^\x20\x09-\x0D]{65,}"
_KEY_COLUMNS = ["id", "digest"]
_LOCATION_SCHEMA = "id bigint, digest bigint, start bigint"
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    joiner: str | None = None,
    shard_passages: int = 2048,
    broadcast_shards: int = 8,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within one document or in duplicate rows. For each row, returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` as word offsets, and the remaining ``text``, which
    keeps its whitespace unless a ``joiner`` is given to separate words. A null text has no words.

    A shard holds about ``shard_passages`` passages, each shorter than twice ``min_words``. Up to
    ``broadcast_shards`` automata are broadcast, and whole texts are streamed through each. Beyond
    that, a pass per shard would be quadratic, so each passage is routed to its shard's automaton.
    """
    salted = salt_skewed_rows(
        docs.select("doc_id", "text"), find_skewed_ids(docs)
    ).select("salt", "row.*")
    texts = salted.select(
        row_key("salt").alias("key"), "doc_id", sanitize_text().alias("text")
    )
    shards = _ReferenceShards.of(
        texts.select("key.*", "doc_id", "text"), min_words, shard_passages
    )
    with_spans = (
        shards.broadcast() if shards.count <= broadcast_shards else shards.route()
    )

    def remove_repeats(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(split_words(texts), spans, joiner)

    result_schema = f"struct<n_words: bigint, n_removed: bigint, spans: {SPANS_SCHEMA}, text: string>"
    result = text_udf(remove_repeats, result_schema)("text", "spans")
    return with_spans.select("doc_id", result.alias("left")).select("doc_id", "left.*")


class _Passages(NamedTuple):
    """Parallel arrays of each passage's anchor, text index, and first and last word index."""

    anchors: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, min_words: int) -> "_Passages":
        ngram_size = min(ANCHOR_WORDS, min_words)
        hashes = ngram_hashes(words.hashes(), ngram_size)
        # Pack each n-gram's position into the low bits, so the minimum also gives the first argmin.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, min_words - ngram_size + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        text_starts = words.bounds[:-1]
        start_limits = words.bounds[1:] - min_words + 1
        text_indices, starts = expand_ranges(
            text_starts, np.maximum(text_starts, start_limits)
        )
        positions = (minima[starts] & 0xFFFFFFFF).view(np.int64)
        is_first = np.diff(positions, prepend=-1) != 0
        is_last = np.diff(positions, append=-1) != 0
        anchors = hashes[positions[is_first]].view(np.int64)
        return cls(
            anchors,
            text_indices[is_first],
            starts[is_first],
            starts[is_last] + min_words - 1,
        )


@dataclass(frozen=True)
class _ReferenceShards:
    """A corpus and, in ``wanted``, each text's anchors that occur at least twice in the corpus.

    Each anchor has a ``spread``: the number of shards needed to hold its passages.
    """

    texts: DataFrame
    wanted: DataFrame
    min_words: int
    count: int

    @classmethod
    def of(
        cls, texts: DataFrame, min_words: int, shard_passages: int
    ) -> "_ReferenceShards":
        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                anchors, text_indices, _, _ = _Passages.of(
                    split_words(_hash_long_words(batch["text"])), min_words
                )
                yield batch.select(_KEY_COLUMNS).take(text_indices).append_column(
                    "anchor", pa.array(anchors)
                )

        all_anchors = materialize_as_parquet(
            texts.mapInArrow(extract_anchors, "id bigint, digest bigint, anchor bigint")
        )
        repeated = materialize_as_parquet(
            all_anchors.groupBy("anchor").count().filter(col("count") > 1)
        )
        n_passages = repeated.select(F.sum("count")).first()[0] or 0
        entry = struct("anchor", ceil(col("count") / shard_passages).alias("spread"))
        # Both sides are materialized, which lets Spark split join partitions skewed by hot anchors.
        candidates = all_anchors.join(repeated.hint("merge"), "anchor")
        candidates = candidates.groupBy(_KEY_COLUMNS).agg(
            collect_set(entry).alias("wanted")
        )
        return cls(
            texts,
            materialize_as_parquet(candidates),
            min_words,
            n_passages // shard_passages + 1,
        )

    def broadcast(self) -> DataFrame:
        """Add repeated ``spans`` to the texts by matching each against all broadcast automata."""
        min_words = self.min_words

        def build_serialized_automaton(shard: pa.Table) -> pa.Table:
            return pa.table(
                {"automaton": [marshal.dumps(tuple(_build_automaton(shard)[0]))]}
            )

        shards = self._passages(salted=False).groupBy("shard")
        serialized = [
            row[0]
            for row in shards.applyInArrow(
                build_serialized_automaton, "automaton binary"
            ).collect()
        ]
        automata = self.texts.sparkSession.sparkContext.broadcast(serialized)

        def find_repeats(texts: pa.Array) -> pa.Array:
            tokenized = [
                text.split()
                for text in _hash_long_words(texts).cast(pa.binary()).to_pylist()
            ]
            spans = [[] for _ in tokenized]
            for payload in automata.value:
                automaton = SuffixAutomaton(*marshal.loads(payload))
                for words, text_spans in zip(tokenized, spans):
                    text_spans += map(tuple, automaton.repeated_spans(words, min_words))
            return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

        return self.texts.withColumn(
            "spans", text_udf(find_repeats, SPANS_SCHEMA)("text")
        )

    def route(self) -> DataFrame:
        """Add repeated ``spans`` to the texts by shuffling each passage to its shard for matching.

        A hot anchor is salted across several shards. Each of those also emits a hash of every
        distinct ``window`` it holds for that anchor, to detect repeats across shards.
        """
        min_words = self.min_words

        def find_repeats(shard: pa.Table) -> pa.Table:
            return _find_shard_repeats(shard, min_words)

        shards = self._passages(salted=True).groupBy("shard")
        is_confirmed = col("window").isNull()
        window_spec = Window.partitionBy(
            "window", when(is_confirmed, F.hash(*_KEY_COLUMNS, "start"))
        )
        spans = (
            shards.applyInArrow(
                find_repeats, f"{_LOCATION_SCHEMA}, end bigint, window binary"
            )
            .withColumn("shards", F.count("*").over(window_spec))
            .filter(is_confirmed | (col("shards") > 1))
            .groupBy(_KEY_COLUMNS)
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
        # This join and the one in _passages share a single shuffle of the texts.
        return self.texts.join(spans.hint("merge"), _KEY_COLUMNS, "left")

    def _passages(self, salted: bool) -> DataFrame:
        min_words, n_shards = self.min_words, self.count

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                words = split_words(_hash_long_words(batch["text"]))
                passages = _Passages.of(words, min_words)
                candidates, spreads = batch["wanted"].flatten().flatten()
                spreads = (
                    spreads.take(pc.index_in(passages.anchors, candidates))
                    .fill_null(0)
                    .to_numpy()
                )
                anchors, text_indices, first_words, last_words = (
                    field[spreads > 0] for field in passages
                )
                spreads = spreads[spreads > 0] if salted else np.ones_like(anchors)
                salts = chain_hash(
                    batch["digest"].to_numpy()[text_indices], first_words
                ).view(np.int64)
                byte_ranges = zip(
                    words.starts[first_words].tolist(), words.ends[last_words].tolist()
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(text_indices)
                            for name in _KEY_COLUMNS
                        },
                        "start": first_words - words.bounds[text_indices],
                        "shard": (anchors + salts % spreads) % n_shards,
                        "is_salted": spreads > 1,
                        "passage": pa.array(
                            [words.data[a:b] for a, b in byte_ranges], pa.binary()
                        ),
                    }
                )

        schema = f"{_LOCATION_SCHEMA}, shard bigint, is_salted boolean, passage binary"
        return self.texts.join(self.wanted.hint("merge"), _KEY_COLUMNS).mapInArrow(
            extract_passages, schema
        )


def _hash_long_words(texts: pa.Array) -> pa.Array:
    """Replace each very long word with its hash, so that shard size is also bounded in bytes."""

    def hash_word(match: re.Match) -> str:
        return f"\0{xxh3_128_digest(match[0].encode()).hex()}"

    has_long_word = pc.match_substring_regex(texts, _LONG_WORD_PATTERN)
    replacements = [
        re.sub(_LONG_WORD_PATTERN, hash_word, text)
        for text in texts.filter(has_long_word).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, has_long_word, pa.array(replacements, texts.type)
    )


def _build_automaton(
    shard: pa.Table,
) -> tuple[SuffixAutomaton, list[list[bytes]], np.ndarray]:
    """Return a shard's automaton, its distinct passages as words, and each row's passage id."""
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    passages = [passage.split() for passage in encoded.dictionary.to_pylist()]
    passage_ids = encoded.indices.to_numpy()
    return (
        SuffixAutomaton.of(zip(passages, np.bincount(passage_ids).tolist())),
        passages,
        passage_ids,
    )


def _find_shard_repeats(shard: pa.Table, min_words: int) -> pa.Table:
    """Return a shard's repeated spans, plus one location for each distinct salted ``window``."""
    automaton, passages, passage_ids = _build_automaton(shard)
    spans = [automaton.repeated_spans(words, min_words) for words in passages]
    matches = [
        (row, *span, None)
        for row, passage_id in enumerate(passage_ids.tolist())
        for span in spans[passage_id]
    ]
    salted_rows = np.flatnonzero(shard["is_salted"].to_numpy())
    windows = {}
    for passage_id, row in dict(
        zip(passage_ids[salted_rows].tolist(), salted_rows.tolist())
    ).items():
        for start in range(len(passages[passage_id]) - min_words + 1):
            window_hash = xxh3_128_digest(
                b" ".join(passages[passage_id][start : start + min_words])
            )
            windows[window_hash] = row, start, start + min_words, window_hash
    match_type = pa.struct({"row": pa.int64(), **_SPAN_FIELDS, "window": pa.binary()})
    rows, starts, ends, hashes = pa.array(
        [*matches, *windows.values()], match_type
    ).flatten()
    *key_cols, passage_starts = (
        shard.select([*_KEY_COLUMNS, "start"]).take(rows).columns
    )
    columns = [
        *key_cols,
        pc.add(passage_starts, starts),
        pc.add(passage_starts, ends),
        hashes,
    ]
    return pa.table(columns, [*_KEY_COLUMNS, *_SPAN_FIELDS, "window"])


def _remove_spans(
    words: TokenizedTexts, spans: pa.ListArray, joiner: str | None
) -> pa.StructArray:
    n_texts = len(spans)
    text_indices = parent_indices(words.bounds)
    text_starts = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        offsets.to_numpy() + text_starts for offsets in spans.flatten().flatten()
    )
    is_removed = coverage_mask(starts, ends, len(words))
    tokens = words.strings if joiner is not None else words.with_spacing()
    remaining = group_into_lists(
        tokens.filter(~is_removed).cast(pa.string()), text_indices[~is_removed], n_texts
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(text_indices[is_removed], minlength=n_texts),
        "spans": mask_to_spans(is_removed, words.bounds),
        "text": pc.binary_join(remaining, joiner or ""),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
