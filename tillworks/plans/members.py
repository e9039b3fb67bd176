"""Member segmentation from purchase history: RFM scores and household grouping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    map_from_entries,
    size,
    struct,
    substr,
    transform,
    unix_date,
    when,
)

from tillworks.functions import envelope, poslog
from tillworks.functions.values import TOTAL_TYPE, calendar_date, number, total
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.operators.parsing import sales
from tillworks.operators.quantiles import exact_quantiles
from tillworks.session import materialize
from tillworks.sources.dataset import read_sales_feed

# The default loyalty card that cashiers swipe for customers without their own.
HOUSE_CARD = "M000000000"

_QUINTILES = {f"fifth_{i}": 20 * i for i in range(1, 5)}


def compute_rfm_scores(sales_df: DataFrame) -> DataFrame:
    """Score each member from 1 to 5 on recency, frequency and spend; ties get the same score.

    The score is one plus the number of quintile boundaries strictly below the member's value.
    Using four exact quantiles per measure avoids a global sort of the members.
    """
    purchases = sales_df.select(
        "member_key",
        calendar_date("businessdaydate").alias("day"),
        number("tender_total").alias("paid"),
    ).dropna()
    members = materialize(
        purchases.groupBy("member_key").agg(
            unix_date(F.max("day")).alias("last_day"),
            count("*").alias("transactions"),
            total("paid").alias("spend"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "transactions", "m_score": "spend"}
    values = members.select(*(col(name).cast(TOTAL_TYPE) for name in measures.values()))
    values = values.unpivot([], None, "measure", "value")
    quintiles = exact_quantiles(values, ["measure"], "value", _QUINTILES)
    cutoffs = map_from_entries(collect_list(struct("measure", array(*_QUINTILES))))
    global_stats = {
        "cuts": quintiles.select(cutoffs).scalar(),
        "latest_day": members.select(F.max("last_day")).scalar(),
    }

    def score(measure: str) -> Column:
        return 1 + size(
            F.filter(col("cuts")[measure], lambda cutoff: cutoff < col(measure))
        )

    return members.withColumns(global_stats).select(
        "member_key",
        (col("latest_day") - col("last_day")).alias("recency_days"),
        "transactions",
        "spend",
        *(score(measure).alias(name) for name, measure in measures.items()),
    )


def group_households(messages: DataFrame, house_card: str = HOUSE_CARD) -> DataFrame:
    """Group members into households linked directly or transitively by shared payment cards.

    Members and cards form a bipartite graph, so a shared card adds only one edge per member.
    Card numbers are hashed before any data is shuffled or stored.
    """
    card_hashes = transform(poslog.card_numbers(), envelope.sha256)
    member_node = concat(lit("m"), "member_key")
    card_node = concat(lit("c"), "card")
    edges = (
        sales(messages, detailed=True, cards=card_hashes)
        .filter(col("member_key") != house_card)
        .select("member_key", explode_outer("cards").alias("card"))
        .select(member_node.alias("a"), coalesce(card_node, member_node).alias("b"))
    )
    is_member = col("node").startswith("m")
    nodes = connected_components(edges).select(
        "component", when(is_member, substr("node", lit(2))).alias("member_key")
    )
    households = nodes.groupBy("component").agg(
        F.min("member_key").alias("household_id"),
        count("member_key").alias("household_members"),
        count_if(col("member_key").isNull()).alias("household_cards"),
    )
    return lookup(nodes.dropna(), households, ["component"]).drop("component")


def member_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's members on recency, frequency and spend for campaign targeting."""
    return compute_rfm_scores(sales(read_sales_feed(spark, data_dir)))


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's members into households by shared payment cards."""
    return group_households(read_sales_feed(spark, data_dir))
