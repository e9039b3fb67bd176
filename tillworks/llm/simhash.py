"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, and only fingerprints are shuffled
until the documents themselves are filtered.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct
from xxhash import xxh64_intdigest

from tillworks.llm.arrays import sizes_to_offsets, expand_ranges
from tillworks.llm.hamming import find_hamming_edges
from tillworks.llm.text import (
    concat_text_bytes,
    row_key,
    split_words,
    text_udf,
    sanitize_text,
)
from tillworks.operators.components import connected_components
from tillworks.operators.joins import salted_join
from tillworks.session import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each
    time. A text shorter than a shingle is one shingle; a null text or one with no words gives zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts, lower_ascii=True)
        data, offsets = concat_text_bytes(words.strings, " ")
        non_empty = np.flatnonzero(np.diff(words.bounds))
        text_starts = words.bounds[non_empty]
        text_ends = words.bounds[non_empty + 1]
        shingle_counts = np.maximum(text_ends - text_starts - shingle_words + 1, 1)
        text_indices, starts = expand_ranges(text_starts, text_starts + shingle_counts)
        ends = np.minimum(starts + shingle_words, text_ends[text_indices])
        byte_ranges = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        hashes = np.array(
            [xxh64_intdigest(data[a:b], SEED) for a, b in byte_ranges], np.uint64
        )
        fingerprints = np.zeros(len(texts), np.uint64)
        shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
        for bit in range(64):
            votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
            fingerprints[non_empty[2 * votes > shingle_counts]] |= 1 << bit
        return pa.array(fingerprints.view(np.int64))

    return text_udf(compute_simhash, "bigint")(sanitize_text(column))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the group's ``component_id`` for each row of ``docs``.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest id, and is null only if all of its ids are. Texts with
    no words have fingerprint zero and are grouped like any other.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _group_fingerprints(fingerprints, max_distance)
    component_ids = grouped.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labelled = salted_join(
        fingerprints,
        salted_join(grouped, component_ids, ["component"]),
        ["fingerprint"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group."""
    grouped = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = grouped.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    # Match the stored key's type exactly, so the window and join share one shuffle of the texts.
    key = row_key().cast(canonical_keys.schema["key"].dataType)
    return (
        docs.select(key.alias("key"), struct("*").alias("row"))
        .withColumn("copy", row_number().over(Window.partitionBy("key").orderBy("key")))
        .filter(col("copy") == 1)
        .join(canonical_keys.hint("merge"), "key")
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize_as_parquet(
        docs.select("doc_id", row_key().alias("key"), fingerprint_col)
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its ``component``."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    deduped = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_hamming_edges(deduped, max_distance))
    components = components.toDF("fingerprint", "component")
    grouped = deduped.join(components.hint("merge"), "fingerprint", "left")
    return materialize_as_parquet(
        grouped.withColumn("component", coalesce("component", "fingerprint"))
    )
