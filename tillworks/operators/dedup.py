"""Deduplication of stored messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tillworks.functions.envelope import dedup_key
from tillworks.operators.joins import find_skewed_keys, lookup
from tillworks.session import materialize, estimate_task_count

PUBLISH_ORDER = ("publish_time", "message_id")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the ``row_number`` limit in every map task before the shuffle, so even a key with
    a third of the rows shuffles only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the earliest published message per ``dedup_key``, whether or not it is valid."""
    return first_per_key(df, ["dedup_key"], PUBLISH_ORDER)


def deduplicate_by_message_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``message_id``, dropping redeliveries but not resends with a new ID."""
    return first_per_key(df, ["message_id"], ["message_id"])


def aggregate_duplicates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key over stored data with wide, mostly unique keys.

    A plain ``groupBy`` would hold a whole input split, uncompressed, in one task's hash table.
    Instead, rows are first repartitioned by key across as many tasks as needed. Only the few hot
    keys are aggregated map-side, so their duplicates are never shuffled to a single task.
    """
    key_hash = xxhash64(*keys)
    is_hot_key = key_hash.isin(
        [row["_digest"] for row in find_skewed_keys(df, key_hash).collect()]
    )
    cold_df = df.filter(~is_hot_key).repartition(estimate_task_count(df), *keys)
    hot_df = df.filter(is_hot_key)
    return (
        cold_df.groupBy(*keys)
        .agg(*aggregates)
        .union(hot_df.groupBy(*keys).agg(*aggregates))
    )


def deduplicate_hot_keys(
    messages: DataFrame, row_id: Column | None = None
) -> DataFrame:
    """Keep only the earliest message for each hot dedup key, leaving other keys untouched.

    Duplicates compress so well that one input split can hold millions, all parsed by one task.
    Hot keys are detected from the envelopes alone, and the final deduplication result is unchanged.
    ``row_id`` must distinguish identical rows and be stable across reads; Parquet scans can omit it.
    """
    if row_id is None:
        row_id = struct("_metadata.file_path", "_metadata.row_index")
    sort_key = struct(*PUBLISH_ORDER, row_id)
    keyed_df = messages.select("*", dedup_key().alias("_key"), sort_key.alias("_place"))
    key_hash = xxhash64("_key")
    hot_hashes = [
        row["_digest"] for row in find_skewed_keys(keyed_df, key_hash).collect()
    ]
    if not hot_hashes:
        return messages
    hot_df = keyed_df.filter(key_hash.isin(hot_hashes))
    earliest_df = materialize(
        hot_df.groupBy("_key").agg(F.min("_place").alias("_first"))
    )
    should_keep = col("_first").isNull() | (col("_first") == col("_place"))
    return (
        lookup(keyed_df, earliest_df, ["_key"])
        .filter(should_keep)
        .select(*messages.columns)
    )
