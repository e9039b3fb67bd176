"""Skew-tolerant joins against lookup tables of any size."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillworks.session import materialize, rows_per_task

# Only the most frequent keys are salted. Any key past this limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
_FIELD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast threshold.

    The scan of a large table stops as soon as its row count alone rules out a broadcast.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    max_bytes = int(amount) * 1024 ** "bkmgtp".index(unit or "b")
    fixed_bytes = _FIELD_BYTES * (len(df.columns) + 1)
    if max_bytes < 0 or df.select(lit(0)).offset(max_bytes // fixed_bytes).take(1):
        return False
    sizes = [
        _variable_length_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    return (df.select(F.sum(sum(sizes, lit(fixed_bytes)))).first()[0] or 0) <= max_bytes


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes a value occupies in a row beyond its fixed-width field."""
    if isinstance(data_type, ArrayType | MapType | StructType):
        value = value.cast("string")
    elif not isinstance(data_type, StringType | BinaryType):
        return lit(0)
    return coalesce(octet_length(value), lit(0))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join to a ``lookup_df`` with at most one row per key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled,
    with skewed keys salted. Measuring adds a scan of each side, so ``lookup_df`` should be cheap to
    compute or materialized. Set ``costly_rows`` to materialize ``df`` if a salted join is needed.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(materialize(df) if costly_rows else df, lookup_df, keys, how)


def find_skewed_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash (``_digest``) and salt count (``_pieces``) of keys too large for one task.

    The result has at most ``MAX_SALTED_KEYS`` rows, so it is safe to broadcast.
    """
    return (
        df.groupBy(key_hash.alias("_digest"))
        .agg(ceil(count("*") / rows_per_task(df.sparkSession)).alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"), "_digest")
        .limit(MAX_SALTED_KEYS)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of ``df`` to spread them across tasks.

    A skewed key's salt count is proportional to its row count, and only that key's ``lookup_df``
    rows are replicated, once per salt. Null keys are salted like any other. The salt is derived
    from the partition ID, so it can separate identical rows and is stable across task retries.
    """
    key_hash = xxhash64(*keys)
    skewed_keys = find_skewed_keys(df, key_hash)
    salt_count = coalesce("_pieces", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_digest", key_hash).join(
            broadcast(skewed_keys), "_digest", "left"
        )
        return joined.withColumn("_piece", salt).drop("_digest", "_pieces")

    salted = add_salt(df, spark_partition_id() % salt_count)
    replicated = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    # The merge hint stops Spark from broadcasting either side based on a size estimate alone.
    return salted.join(replicated.hint("merge"), [*keys, "_piece"], how).drop("_piece")
