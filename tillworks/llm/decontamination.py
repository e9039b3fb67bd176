"""Detect benchmark contamination in training documents by n-gram matching.

Every word n-gram of a benchmark item is a pattern for a Wu-Manber search. Words are runs of
letters, digits and non-ASCII characters, compared after ASCII lowercasing. The search index is
sent to the executors, so the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import (
    SPANS_SCHEMA,
    coverage_mask,
    expand_ranges,
    group_into_lists,
    mask_to_spans,
)
from tillworks.llm.text import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    split_words,
    text_udf,
    sanitize_text,
)
from tillworks.llm.wu_manber import PatternSet
from tillworks.session import materialize_as_parquet

WINDOW_WORDS = 10
# Maximum benchmark text to index and send to executors per pass. The index is about 15x as large.
CHUNK_BYTES = 4 << 20

_MATCHES_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` per row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A non-empty item with fewer words than
    ``ngram_size`` is treated as a single n-gram. ``n_hit`` counts the words covered by any matching
    n-gram, and ``spans`` are their positions. ``item_ids`` are distinct, sorted strings; an item
    with a null ID still matches but isn't listed. Null text has no words. A benchmark larger than
    ``part_bytes`` is searched in chunks, one pass each, and spans from different chunks may overlap.
    """
    spans = array_sort("found.spans")
    return _find_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, ngram_size, part_bytes
    ).select(
        "row.doc_id",
        "found.n_words",
        _count_covered_words(spans).alias("n_hit"),
        spans.alias("spans"),
        array_sort(array_distinct(array_compact("found.item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    matches_df = _find_benchmark_matches(docs, benchmark, ngram_size, part_bytes)
    return matches_df.filter(size("found.spans") == 0).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    df = docs.select(struct("*").alias("row"))
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark, part_bytes)):
        matches = text_udf(_ItemIndex.of(items, ngram_size).search, _MATCHES_SCHEMA)(
            sanitize_text("row.text")
        )
        if chunk_index == 0:
            df = df.withColumn("found", matches)
            continue
        merged_arrays = (
            concat(f"found.{name}", f"more.{name}").alias(name)
            for name in ("spans", "item_ids")
        )
        df = materialize_as_parquet(df).withColumn("more", matches)
        df = df.select("row", struct("found.n_words", *merged_arrays).alias("found"))
    return df


def _iter_benchmark_chunks(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct items in chunks of up to ``part_bytes``, not counting a chunk's largest item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_chunks = 1
    while True:
        bucket = pmod(xxhash64("item_id", "text"), num_chunks)
        chunk_sizes = items.groupBy(bucket).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_chunk_bytes = chunk_sizes.select(F.max("load")).first()[0] or 0
        if largest_chunk_bytes <= part_bytes:
            break
        num_chunks = num_chunks * largest_chunk_bytes // part_bytes + 1
    for chunk_index in range(num_chunks):
        yield items.filter(bucket == chunk_index).toArrow()


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), word_count.alias("words"))

    initial_value = struct(
        *(lit(0).cast("long").alias(name) for name in ("reach", "words"))
    )
    return aggregate(sorted_spans, initial_value, merge_span, lambda acc: acc["words"])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, LETTERS_AND_DIGITS, lower_ascii=True)


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from the distinct n-grams of one length to benchmark items.

    N-gram ``i`` occurs in ``items[bounds[i]:bounds[i + 1]]``.
    """

    length: int
    patterns: PatternSet
    items: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _ItemIndex:
    """Search index over benchmark items.

    N-grams are indexed separately by length, since one short pattern would reduce every Wu-Manber
    shift.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    windows: list[_WindowIndex]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_ItemIndex":
        words = _tokenize(items["text"].combine_chunks())
        encoded = words.strings.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        lengths = np.minimum(np.diff(words.bounds), ngram_size)
        windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            item_starts = words.bounds[item_indices]
            item_ends = words.bounds[item_indices + 1]
            range_indices, starts = expand_ranges(item_starts, item_ends - length + 1)
            ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
            unique_ngrams, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            order = np.argsort(pattern_ids)
            offsets = np.searchsorted(
                pattern_ids[order], np.arange(len(unique_ngrams) + 1)
            )
            windows.append(
                _WindowIndex(
                    length,
                    PatternSet.of(unique_ngrams),
                    item_indices[range_indices[order]],
                    offsets,
                )
            )
        return cls(items["item_id"].combine_chunks(), encoded.dictionary, windows)

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        token_ids = pc.index_in(words.strings, self.vocabulary).fill_null(-1).to_numpy()
        match_mask = np.zeros(len(words), bool)
        doc_item_pairs = [np.zeros(0, np.int64)]
        for window_index in self.windows:
            starts, pattern_ids = window_index.patterns.find(token_ids)
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = starts + window_index.length <= words.bounds[doc_indices + 1]
            match_mask |= coverage_mask(
                starts[within_doc], starts[within_doc] + window_index.length, len(words)
            )
            doc_indices, pattern_ids = np.divmod(
                np.unique(doc_indices[within_doc] << 32 | pattern_ids[within_doc]),
                1 << 32,
            )
            match_indices, positions = expand_ranges(
                window_index.bounds[pattern_ids], window_index.bounds[pattern_ids + 1]
            )
            doc_item_pairs.append(
                doc_indices[match_indices] << 32 | window_index.items[positions]
            )
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(doc_item_pairs)), 1 << 32
        )
        item_ids = group_into_lists(
            self.item_ids.take(item_indices), doc_indices, len(texts)
        )
        columns = [
            np.diff(words.bounds),
            mask_to_spans(match_mask, words.bounds),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])
