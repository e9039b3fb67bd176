"""Approximate aggregations and sampling for cases where exact results need a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillworks.functions import times
from tillworks.functions.values import AMOUNT_TYPE, calendar_date, number, safe_divide
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.parsing import sales
from tillworks.session import new_work_folder
from tillworks.sources.dataset import read_sales_feed, read_table
from tillworks.sources.tables import Table

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def member_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of member keys for each store and week."""
    week = times.week_start(calendar_date("businessdaydate")).cast("string")
    return (
        sales_df.select("retailstoreid", week.alias("week_label"), "member_key")
        .dropna()
        .groupBy("retailstoreid", "week_label")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("member_key", _REGISTER_BITS).alias("members"),
        )
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct members per store-week, store, week and overall."""
    grain = lit(["store_week", "store", "week", "chain"])[grouping_id().cast("int")]
    return (
        sketches.cube("retailstoreid", "week_label")
        .agg(
            grain.alias("grain"),
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("members")).alias("members_estimate"),
        )
        .fillna("*")
        .select(
            "grain", "retailstoreid", "week_label", "transactions", "members_estimate"
        )
    )


def estimate_basket_quantiles(events: DataFrame) -> DataFrame:
    """Estimate basket value quantiles per store and for the whole chain."""
    # Use integer cents: the estimator works on doubles and must return an exact input value.
    cents = (number("tender_total") * 100).cast("long")
    estimates = percentile_approx("cents", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        events.select("retailstoreid", cents.alias("cents"))
        .filter(col("cents").isNotNull())
        .rollup("retailstoreid")
        .agg(
            when(grouping_id() == 0, "store").otherwise("chain").alias("grain"),
            count("*").alias("transactions"),
            estimates.cast("array<decimal(11,0)>").alias("cents"),
        )
        .fillna("*", ["retailstoreid"])
        .select(
            "grain",
            "retailstoreid",
            "transactions",
            *(
                (col("cents")[i] / 100).cast(AMOUNT_TYPE).alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def sample_receipts(events: DataFrame, per_store: int = 25, seed: int = 0) -> DataFrame:
    """Return a uniform sample of distinct receipts, stratified by store, with sampling weights.

    Receipts are ranked by a seeded hash, so row order and duplicates do not affect the sample.
    """
    receipts = (
        events.filter(col("barcode") != "")
        .select("retailstoreid", "barcode")
        .distinct()
    )
    sort_hash = xxhash64(lit(seed), "retailstoreid", "barcode")
    sampled = top_n_per_key(
        receipts, ["retailstoreid"], [sort_hash, "barcode"], per_store, "draw"
    )
    populations = receipts.groupBy("retailstoreid").agg(count("*").alias("population"))
    return (
        sampled.join(populations, "retailstoreid")
        .withColumn("sample_size", least("population", lit(per_store)).cast("int"))
        .withColumn("weight", safe_divide("population", "sample_size"))
        .drop("draw")
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's member sketches per store and week, and return distinct count estimates."""
    sketches = member_sketches(sales(read_sales_feed(spark, data_dir)))
    table = Table(spark, new_work_folder(spark, "member-sketches"), sketches.schema)
    table.append(sketches)
    return estimate_distinct_members(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of archived basket values per store and for the whole chain."""
    return estimate_basket_quantiles(read_table(spark, data_dir, "event_archive"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 25 archived receipts per store."""
    return sample_receipts(read_table(spark, data_dir, "event_archive"))
