"""Detect and salt skewed document IDs, such as null or heavily duplicated IDs.

Operators hash-partition documents by ID or text, which would send all such rows to one task.
Spark's hash functions skip nulls, so adding ``salt`` to the hash redistributes only skewed rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from tillworks.operators.joins import lookup
from tillworks.operators.ordered import Timeline
from tillworks.session import materialize_as_parquet

MAX_ROWS_PER_ID = 64
# Duplicates are numbered in slices of 2 ** _SLICE_BITS rows, so no window partition holds them all.
_SLICE_BITS = 16


def find_skewed_ids(
    df: DataFrame, limit: int = MAX_ROWS_PER_ID, weight: Column | None = None
) -> DataFrame:
    """Return the ``id_hash`` of each ``doc_id`` with multiple rows and total weight over ``limit``.

    By default each row has weight 1, and only the ID column is read.
    """
    total_weight = count("*") if weight is None else F.sum(weight)
    is_skewed = ((count("*") > 1) & (total_weight > limit)).alias("crowded")
    return materialize_as_parquet(
        df.groupBy(_id_hash()).agg(is_skewed).filter("crowded").select("id_hash")
    )


def salt_skewed_rows(docs: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Return each ``row`` of ``docs`` with a ``salt`` that is null unless its ID is in ``skewed_ids``.

    The salt is a hash of the row's text, if present, and its row number among duplicates with the
    same ID and text. The salts for a text therefore don't depend on how ``docs`` is partitioned.
    """
    text = col("row.text") if "text" in docs.columns else lit("")
    keyed_df = docs.select(struct("*").alias("row"), _id_hash())
    null_salt = lit(None).cast("long").alias("salt")
    if skewed_ids.isEmpty():
        return keyed_df.select("row", null_salt)
    # Materialize the generated row IDs before using them, so they stay stable across task retries.
    skewed_df = materialize_as_parquet(
        lookup(keyed_df, skewed_ids, ["id_hash"], "semi").select(
            "row",
            xxhash64("id_hash", text).alias("original"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    timeline = Timeline(["original"], ["serial"], shiftright("serial", _SLICE_BITS))
    row_numbers_df = timeline.with_running_total(skewed_df.drop("row"), "copy", lit(1))
    numbered_df = skewed_df.join(
        row_numbers_df.select("serial", "copy").hint("merge"), "serial"
    )
    salted_df = numbered_df.select("row", xxhash64(text, "copy").alias("salt"))
    return (
        lookup(keyed_df, skewed_ids, ["id_hash"], "anti")
        .select("row", null_salt)
        .union(salted_df)
    )


def _id_hash() -> Column:
    return xxhash64(col("doc_id").cast("string")).alias("id_hash")
