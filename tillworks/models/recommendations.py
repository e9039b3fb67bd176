"""SKU recommendations for each member.

Members keep returning to a few departments, and within a department they favour popular SKUs.
A SKU's score is its share of a shelf's buyers times the member's affinity for that shelf, where a
``shelf`` is a department or the whole catalogue. There is no member-SKU or SKU-SKU cross join: each
member is joined to just enough of a shelf's top-ranked SKUs to find ones they haven't bought.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions import poslog
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import Timeline
from tillworks.operators.parsing import sales
from tillworks.session import materialize
from tillworks.sources.dataset import read_sales_feed

_ALL_DEPARTMENTS = "*"
# A member's affinity for the whole catalogue, as a pseudo-count of purchased SKUs.
_GLOBAL_PRIOR_WEIGHT = 4
# The house card's candidates span nearly the whole catalogue, so ranks are chunked to avoid skew.
_RANKS_PER_ROW = 1000


def extract_purchases(messages: DataFrame) -> DataFrame:
    """Return the distinct SKUs that each member bought, with their departments."""
    lines = transform(
        poslog.live_lines("sku", "department"),
        lambda line: struct(
            line["sku"].alias("sku"), line["department"].alias("department")
        ),
    )
    return (
        sales(messages, detailed=True, lines=lines)
        .select("member_key", inline("lines"))
        .dropna(subset=["member_key", "sku"])
        .groupBy("member_key", "sku")
        .agg(F.min("department").alias("department"))
    )


def recommend(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return each member's top ``n`` SKUs ranked by score, excluding those already purchased."""
    purchases = materialize(purchases)
    shelves = array(lit(_ALL_DEPARTMENTS), concat(lit("department "), "department"))
    shelf_purchases = purchases.withColumn("shelf", explode(array_compact(shelves)))
    affinity = when(col("shelf") == _ALL_DEPARTMENTS, _GLOBAL_PRIOR_WEIGHT).otherwise(
        col("owned")
    )
    max_rank = col("owned") + n
    rank_chunk = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    member_ranks = (
        shelf_purchases.groupBy("member_key", "shelf")
        .agg(count("*").alias("owned"))
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("member_key", "shelf", "start")
        .withColumn("place", explode(rank_chunk))
    )
    candidates = lookup(
        member_ranks, _rank_by_popularity(shelf_purchases), ["shelf", "place"], "inner"
    )
    scores = (
        candidates.groupBy("member_key", "sku")
        .agg(F.sum((affinity * col("share")).cast("decimal(28,15)")).alias("score"))
        .join(purchases, ["member_key", "sku"], "anti")
    )
    top_skus = top_n_per_key(
        scores, ["member_key"], [desc("score"), "sku"], n, "rec_rank"
    )
    return top_skus.select("member_key", "rec_rank", "sku")


def _rank_by_popularity(shelf_purchases: DataFrame) -> DataFrame:
    """Return each shelf's SKUs with their popularity rank (``place``) and ``share`` of buyers."""
    # Break ties with a hash, whose first byte also buckets the long tail of equal counts.
    buyers_desc = -col("buyers")
    sku_hash = xxhash64("sku")
    by_popularity = Timeline(
        ["shelf"],
        [buyers_desc, sku_hash, "sku"],
        struct(buyers_desc, shiftright(sku_hash, 56)),
    )
    buyer_counts = shelf_purchases.groupBy("shelf", "sku").agg(
        count("*").alias("buyers")
    )
    ranked_df = by_popularity.with_running_total(buyer_counts, "place", lit(1))
    share = (col("buyers") / col("count")).alias("share")
    with_totals = lookup(ranked_df, shelf_purchases.groupBy("shelf").count(), ["shelf"])
    return materialize(with_totals.select("shelf", "place", "sku", share))


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Recommend ten SKUs per member, based on purchases published before the cutoff."""
    return recommend(
        extract_purchases(
            read_sales_feed(spark, data_dir, col("publish_time") < cutoff)
        )
    )
