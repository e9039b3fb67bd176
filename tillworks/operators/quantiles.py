"""Exact quantiles of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.operators.ordered import Timeline
from tillworks.session import materialize

# Adjacent buckets differ by 0.1%, so fewer than 100,000 of them cover all 64-bit values.
_BUCKETS_PER_LOG_UNIT = 1_000
_SLICES_PER_BUCKET = 100_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the value at ascending rank ceil(n * percentile / 100) for each group of n rows.

    The first pass builds a log-scale histogram to find the bucket containing each rank. The second
    pass sorts only the distinct values in those buckets. ``df`` is scanned twice, so it should be
    materialized. Keys and values must not be null.
    """
    log_value = (
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.select(*keys, value_col, floor(log_value).alias("_band"))

    def contains_rank(rank_col: str) -> Column:
        return col(rank_col).between(
            col("_through") - col("count") + 1, col("_through")
        )

    group_window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(group_window)
    ranks = {
        name: call_function("div", group_size * percentile + 99, lit(100))
        for name, percentile in percentiles.items()
    }
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {"_through": F.sum("count").over(group_window.orderBy("_band")), **ranks}
        )
        .filter(array_contains(array(*map(contains_rank, percentiles)), True))
        .select(
            *keys,
            "_band",
            *percentiles,
            (col("_through") - col("count")).alias("_below"),
        )
    )
    candidates = lookup(
        bucketed, materialize(target_buckets), [*keys, "_band"], "inner"
    )
    value_counts = candidates.groupBy(*target_buckets.columns, value_col).count()
    bucket_timeline = Timeline(
        [*keys, "_band"], [value_col], floor(log_value * _SLICES_PER_BUCKET)
    )
    return (
        bucket_timeline.with_running_total(value_counts, "_in_band", "count")
        .withColumn("_through", col("_below") + col("_in_band"))
        .groupBy(*keys)
        .agg(
            *(
                F.max(when(contains_rank(name), col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )
