"""Shared utilities for the text classifiers: feature hashing and size-limited training samples."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillworks.llm.arrays import sizes_to_offsets, group_into_lists
from tillworks.llm.text import row_key, text_udf, sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes in a training sample."""

    max_rows: int = 20_000
    max_bytes: int = 24 << 20


@dataclass(frozen=True)
class TrainingExamples:
    """Sparse training data: row ``i`` has ``labels[i]`` and ``features[bounds[i]:bounds[i+1]]``."""

    features: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return [
            self.features[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], pa.ListArray],
    limits: SampleLimits,
) -> TrainingExamples:
    """Draw a reproducible random sample of whole labelled documents and featurize it on executors.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; rows with other labels are ignored. Texts
    are deduplicated per label so that a heavily duplicated text cannot dominate the model.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    doc_metadata = docs.select(
        "doc_id", row_key().alias("key"), sanitize_text().alias("text")
    ).select(
        "doc_id",
        "key",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("bytes"),
    )
    sampled_keys = (
        doc_metadata.filter(col("bytes") <= limits.max_bytes)
        .join(valid_labels.distinct().hint("merge"), "doc_id")
        .groupBy("draw", "label", "bytes")
        .agg(F.min("key").alias("key"))
        .orderBy("draw", "label")
        .limit(limits.max_rows)
        .toArrow()
    )
    sampled_keys = sampled_keys.filter(
        np.cumsum(sampled_keys["bytes"].to_numpy()) <= limits.max_bytes
    )
    if not len(sampled_keys):
        return TrainingExamples(
            np.zeros(0, np.int32), sizes_to_offsets([]), np.zeros(0, bool)
        )
    sample = (
        docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        .join(broadcast(docs.sparkSession.createDataFrame(sampled_keys)), "key")
        .dropDuplicates(["draw", "label"])
        .select(
            "draw", "label", text_udf(featurize, "array<int>")("text").alias("features")
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    features = sample["features"].combine_chunks()
    offsets = sizes_to_offsets(features.value_lengths().to_numpy())
    return TrainingExamples(
        features.flatten().to_numpy(), offsets, sample["label"].to_numpy() == 1
    )


def hashed_binary_features(
    terms: list[tuple[np.ndarray, np.ndarray]], bits: int, num_texts: int
) -> pa.ListArray:
    """Return each text's distinct feature indices: the top ``bits`` bits of its 64-bit term hashes.

    ``terms`` holds pairs of equal-length arrays: each term's text index and its hash.
    """
    keys = [
        text_idx << bits | (hashes >> (64 - bits)).view(np.int64)
        for text_idx, hashes in terms
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return group_into_lists(
        (keys & ((1 << bits) - 1)).astype(np.int32), keys >> bits, num_texts
    )
