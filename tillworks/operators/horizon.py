"""Simulate time-bounded deduplication on stored messages.

A message is kept if it arrives more than the horizon after the last kept message with the same key,
so each decision depends on all earlier ones. Most keys are scanned sequentially. For skewed keys,
the chain of kept messages is found by pointer doubling, distributed across all executors.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)

from tillworks.functions.envelope import dedup_key
from tillworks.functions.times import SECOND
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import join_as_of
from tillworks.session import materialize, rows_per_task, materialize_as_parquet

_COLUMNS = ("message_id", "dedup_key", "passed", "kept_message_id", "pass_number")


def mark_duplicates_within_horizon(
    messages: DataFrame, horizon_seconds: int = 600
) -> DataFrame:
    """Flag whether each distinct message is kept, and add its kept message's ID and pass number.

    Keys that exceed the per-task row limit use pointer doubling, which gives the same result.
    """
    horizon_micros = horizon_seconds * SECOND
    max_rows = rows_per_task(messages.sparkSession)
    df = messages.select(dedup_key().alias("dedup_key"), "publish_time", "message_id")
    skewed_keys = materialize(
        df.groupBy("dedup_key").count().filter(col("count") > max_rows)
    )
    if skewed_keys.isEmpty():
        marked = _mark_by_sequential_scan(df, horizon_micros)
    else:
        joined = lookup(df, skewed_keys, ["dedup_key"])
        is_skewed = col("count").isNotNull()
        skewed_rows = materialize(
            joined.filter(is_skewed).select(*df.columns).distinct()
        )
        marked = _mark_by_sequential_scan(
            joined.filter(~is_skewed), horizon_micros
        ).unionByName(_mark_by_pointer_doubling(skewed_rows, horizon_micros))
    is_kept = col("message_id") == col("kept_message_id")
    return marked.withColumn("passed", is_kept).select(*_COLUMNS)


def _mark_by_sequential_scan(df: DataFrame, horizon_micros: int) -> DataFrame:
    """Mark duplicates for keys that fit in one task by scanning their messages in time order."""
    message = struct(unix_micros("publish_time").alias("at"), "message_id")
    grouped = df.groupBy("dedup_key").agg(
        sort_array(collect_set(message)).alias("queue")
    )
    sorted_messages = col("queue")
    kept_indices = col("starts")

    # A SQL fold would copy its growing list of kept indices at every step, taking quadratic time.
    @arrow_udf("array<int>")
    def find_kept_indices(timestamp_arrays: pa.Array) -> pa.Array:
        indices = [
            list(_iter_kept_indices(timestamps, horizon_micros))
            for timestamps in timestamp_arrays.to_pylist()
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    def get_ids_within_horizon(start: Column, index: Column) -> Column:
        end = coalesce(get(kept_indices, index + 1), size(sorted_messages))
        return F.slice(sorted_messages, start + 1, end - start)["message_id"]

    return (
        grouped.withColumn("starts", find_kept_indices(sorted_messages["at"]))
        .select(
            "dedup_key",
            posexplode(transform(kept_indices, get_ids_within_horizon)).alias(
                "index", "ids"
            ),
        )
        .withColumns(
            {"kept_message_id": col("ids")[0], "pass_number": col("index") + 1}
        )
        .select(
            "dedup_key",
            "kept_message_id",
            "pass_number",
            explode("ids").alias("message_id"),
        )
    )


def _iter_kept_indices(timestamps: list[int], horizon_micros: int) -> Iterator[int]:
    index = 0
    while index < len(timestamps):
        yield index
        index = bisect_right(timestamps, timestamps[index] + horizon_micros, index)


def _mark_by_pointer_doubling(df: DataFrame, horizon_micros: int) -> DataFrame:
    """Mark duplicates for keys of any size. Each iteration doubles the kept messages found."""
    publish_times = df.groupBy("dedup_key", "publish_time").agg(
        F.min("message_id").alias("kept_message_id")
    )
    join_keys = ["dedup_key", "publish_time"]
    kept_times = publish_times.groupBy("dedup_key").agg(
        F.min("publish_time").alias("publish_time"), lit(1).alias("pass_number")
    )
    kept_times = materialize(kept_times)
    pointers = materialize(_find_next_kept_times(publish_times, horizon_micros))
    stride = 1
    while True:
        new_kept_times = kept_times.join(pointers, join_keys).select(
            "dedup_key",
            col("target").alias("publish_time"),
            (col("pass_number") + stride).alias("pass_number"),
        )
        new_kept_times = materialize_as_parquet(new_kept_times)
        if new_kept_times.isEmpty():
            break
        kept_times = kept_times.unionByName(new_kept_times)
        next_pointers = pointers.toDF("dedup_key", "target", "further")
        doubled = lookup(pointers, next_pointers, ["dedup_key", "target"], "inner")
        pointers = materialize_as_parquet(
            doubled.select(*join_keys, col("further").alias("target"))
        )
        stride *= 2
    kept_message = struct("kept_message_id", "pass_number")
    kept_times = kept_times.join(publish_times, join_keys).withColumn(
        "kept", kept_message
    )
    marked = join_as_of(df, kept_times, ["dedup_key"], "publish_time", "kept")
    return marked.select("dedup_key", "message_id", "kept.*")


def _find_next_kept_times(publish_times: DataFrame, horizon_micros: int) -> DataFrame:
    """Map each publish time to ``target``, the key's first publish time beyond the horizon."""
    min_next_time = timestamp_micros(unix_micros("publish_time") + horizon_micros + 1)
    probes = publish_times.select(
        "dedup_key", "publish_time", min_next_time.alias("time")
    )
    targets = publish_times.withColumns(
        dict.fromkeys(["time", "target"], col("publish_time"))
    )
    joined = join_as_of(
        probes, targets, ["dedup_key"], "time", "target", look_ahead=True
    )
    return joined.filter(col("target").isNotNull()).select(
        "dedup_key", "publish_time", "target"
    )
