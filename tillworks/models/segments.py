"""Member segmentation by purchase frequency, basket value and basket size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    size,
    stddev_pop,
)

from tillworks.functions import poslog
from tillworks.functions.values import number, safe_divide
from tillworks.operators.parsing import sales
from tillworks.session import materialize
from tillworks.sources.dataset import read_sales_feed

_FEATURE_COLUMNS = ("transactions", "average_basket", "average_lines")
_MEMBERS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8
# Round for reproducibility: the last bits of floating-point sums depend on task completion order.
_ROUNDING_DIGITS = 9


def build_shopping_profiles(messages: DataFrame) -> DataFrame:
    """Compute the count, mean value and mean line count of each member's paid sales."""
    sales_df = sales(
        messages, paid=number("tender_total"), lines=size(poslog.sale_lines())
    )
    return (
        sales_df.filter(col("member_key").isNotNull() & (col("paid") > 0))
        .groupBy("member_key")
        .agg(
            count("*").alias("transactions"),
            safe_divide(F.sum("paid"), count("*")).alias("average_basket"),
            safe_divide(F.sum("lines"), count("*")).alias("average_lines"),
        )
    )


def segment_members(profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment``, numbered in ascending order of purchase frequency."""
    profiles = materialize(profiles)
    num_members, features = _standardise_features(profiles)
    if not num_members:
        return profiles.withColumn("segment", lit(0))
    centres = sorted(
        _fit_cluster_centres(
            profiles.withColumn("point", features), num_members, k, seed
        )
    )

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col("point")[axis] - coord) ** 2 for axis, coord in enumerate(centre)
        )

    distances = array(*map(squared_distance, centres))
    nearest = array_position(distances, array_min(distances)).cast("int") - 1
    return (
        profiles.withColumn("point", features)
        .withColumn("segment", nearest)
        .drop("point")
    )


def _fit_cluster_centres(
    df: DataFrame, num_members: int, k: int, seed: int
) -> list[list[float]]:
    """Return the k-means centres of ``point``, or its distinct values if there are at most ``k``.

    Members are partitioned and sorted by key, and the partition count depends only on the member
    count, so the centres are deterministic across runs and Spark clusters.
    """
    distinct_points = df.select("point").distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [row.point for row in distinct_points]
    train_df = (
        df.repartition(
            max(_MIN_PARTITIONS, num_members // _MEMBERS_PER_PARTITION), "member_key"
        )
        .sortWithinPartitions("member_key")
        .select(array_to_vector("point").alias("features"))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(materialize(train_df))
    return [
        centre.round(_ROUNDING_DIGITS).tolist() for centre in model.clusterCenters()
    ]


def _standardise_features(profiles: DataFrame) -> tuple[int, Column]:
    """Return the member count and the log-transformed features scaled to mean 0 and variance 1."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = (
        array(
            F.round(avg(feature), _ROUNDING_DIGITS),
            F.round(stddev_pop(feature), _ROUNDING_DIGITS),
        )
        for feature in log_features
    )
    num_members, *moments = profiles.select(count("*"), *moments).first()
    z_scores = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    )
    return num_members, array(*z_scores)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's members into five segments by visits, basket value and basket size."""
    return segment_members(build_shopping_profiles(read_sales_feed(spark, data_dir)))
