"""Sales reports by store, region, tender, hour and cashier."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    from_utc_timestamp,
    grouping,
    lag,
    lead,
    lit,
    lower,
    sequence,
    size,
    trim,
    try_make_timestamp,
    weekday,
    when,
)

from tillworks.functions import poslog, times
from tillworks.functions.values import (
    TOTAL_TYPE,
    calendar_date,
    empty_to_null,
    number,
    safe_divide,
    total,
)
from tillworks.operators.joins import lookup
from tillworks.operators.parsing import sales
from tillworks.schemas import SALE_FIELDS
from tillworks.sources.dataset import read_sales_feed, read_table


def filter_dated_transactions(events: DataFrame) -> DataFrame:
    """Keep transactions with a parseable ``business_date`` and add ``month_start``."""
    return (
        events.withColumn("business_date", calendar_date("businessdaydate"))
        .filter(col("business_date").isNotNull())
        .withColumn("month_start", times.month_start("business_date"))
    )


def _sales_aggregates(total_alias: str = "revenue") -> tuple[Column, Column]:
    return count("*").alias("transactions"), total(number("tender_total")).alias(
        total_alias
    )


def aggregate_daily_sales(events: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue, tax, discounts and active tills by store and business day."""
    tender_total = number("tender_total")
    return (
        filter_dated_transactions(events)
        .groupBy("retailstoreid", "business_date")
        .agg(
            count("*").alias("transactions"),
            count(tender_total).alias("priced"),
            total(tender_total).alias("revenue"),
            total(number("taxtotal")).alias("tax"),
            total(number("transaction_discount_amount")).alias("discount"),
            safe_divide(F.sum(tender_total), count(tender_total)).alias(
                "average_basket"
            ),
            count_distinct("workstationid").alias("tills"),
        )
    )


def aggregate_regional_sales(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate monthly sales by store, with rollups to state, region and chain level."""
    monthly_sales = (
        filter_dated_transactions(events)
        .groupBy("month_start", col("retailstoreid").alias("store_id"))
        .agg(*_sales_aggregates())
        .join(stores, "store_id", "left")
        .fillna("unknown", ["store_region", "store_state"])
    )
    hierarchy_cols = ["store_region", "store_state", "store_id"]
    grain = (
        when(grouping("store_region") == 1, "chain")
        .when(grouping("store_state") == 1, "region")
        .when(grouping("store_id") == 1, "state")
        .otherwise("store")
    )
    grouping_sets = [
        ["month_start", *hierarchy_cols[:depth]]
        for depth in range(len(hierarchy_cols) + 1)
    ]
    return (
        monthly_sales.groupingSets(grouping_sets, "month_start", *hierarchy_cols)
        .agg(
            grain.alias("grain"),
            F.sum("transactions").alias("transactions"),
            total("revenue").alias("revenue"),
        )
        .fillna("*", hierarchy_cols)
        .select("month_start", "grain", *hierarchy_cols, "transactions", "revenue")
    )


def compute_tender_shares(events: DataFrame) -> DataFrame:
    """Compute each tender type's amount and share of transactions, per store and month."""
    tender = coalesce(empty_to_null(lower(trim("tender_type"))), lit("unknown"))
    store_month_total = F.sum("transactions").over(
        Window.partitionBy("retailstoreid", "month_start")
    )
    return (
        filter_dated_transactions(events)
        .groupBy("retailstoreid", "month_start", tender.alias("tender"))
        .agg(*_sales_aggregates("amount"))
        .withColumn("transaction_share", safe_divide("transactions", store_month_total))
    )


def compute_revenue_trend(events: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per store, with 7-day, month-to-date and prior-week figures.

    The windows run over daily totals, so a store's partition has at most one row per day.
    """
    store_window = Window.partitionBy("retailstoreid").orderBy("business_date")
    day = col("business_date")
    sales_date = col("traded")
    fill_end_date = coalesce(date_sub(lead(day).over(store_window), 1), day)
    daily_revenue = (
        filter_dated_transactions(events)
        .groupBy("retailstoreid", "business_date")
        .agg(total(number("tender_total")).alias("revenue"))
        .withColumns({"traded": day, "until": fill_end_date})
        .withColumn("business_date", explode(sequence("traded", "until")))
        .withColumn(
            "revenue",
            when(day == sales_date, col("revenue")).otherwise(0).cast(TOTAL_TYPE),
        )
    )
    month_window = Window.partitionBy("retailstoreid", times.month_start(day)).orderBy(
        day
    )
    return daily_revenue.select(
        "retailstoreid",
        "business_date",
        "revenue",
        F.sum("revenue")
        .over(store_window.rowsBetween(-6, 0))
        .cast(TOTAL_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue").over(month_window).cast(TOTAL_TYPE).alias("revenue_mtd"),
        lag("revenue", 7).over(store_window).alias("revenue_week_before"),
    )


@cache
def _plain_zone_names() -> list[str]:
    return sorted(name for name in available_timezones() if "/" not in name)


def _is_known_zone(zone: Column) -> Column:
    """Return true for an IANA name that Spark can resolve. Spark alone would also accept ``PST``."""
    timestamp_parts = (lit(part) for part in (2000, 1, 1, 12, 0, 0))
    is_resolvable = try_make_timestamp(*timestamp_parts, zone).isNotNull()
    return (zone.contains("/") | zone.isin(_plain_zone_names())) & is_resolvable


def aggregate_hourly_traffic(messages: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by weekday and hour in each store's time zone, or UTC if it is unknown."""
    transactions = sales(messages, end_time=poslog.end_time())
    transactions = transactions.select(
        "retailstoreid", "end_time", "tender_total"
    ).dropna()
    store_zones = stores.filter(_is_known_zone(col("time_zone"))).select(
        col("store_id").alias("retailstoreid"), "time_zone"
    )
    with_zone = lookup(transactions, store_zones, ["retailstoreid"], costly_rows=True)
    local_time = from_utc_timestamp("end_time", coalesce("time_zone", lit("UTC")))
    return (
        with_zone.groupBy(
            "retailstoreid",
            times.utc_date(local_time).alias("local_date"),
            times.utc_hour(local_time).alias("local_hour"),
        )
        .agg(*_sales_aggregates())
        .withColumn("local_weekday", weekday("local_date") + 1)
        .groupBy("retailstoreid", "local_weekday", "local_hour")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("active_days"),
            total("revenue").alias("revenue"),
        )
    )


def compute_void_rates(messages: DataFrame) -> DataFrame:
    """Compute each cashier's cancellations and voids, and the void rate of same-store peers."""
    transactions = sales(
        messages,
        employee_id=poslog.employee_id(),
        is_cancelled=poslog.is_cancelled(),
        voids=poslog.sale_lines("voided")["voided"],
    )

    def sum_over_peers(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("retailstoreid")) - col(col_name)

    return (
        transactions.filter(col("employee_id").isNotNull())
        .groupBy("retailstoreid", "employee_id")
        .agg(
            count("*").alias("transactions"),
            count_if("is_cancelled").alias("cancelled"),
            F.sum(size("voids")).alias("line_count"),
            F.sum(size(array_remove("voids", False))).alias("voided"),
        )
        .withColumn("void_rate", safe_divide("voided", "line_count"))
        .withColumn(
            "peer_void_rate",
            safe_divide(sum_over_peers("voided"), sum_over_peers("line_count")),
        )
    )


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales per store from the union of the event archive and the feed."""
    archived_sales = read_table(spark, data_dir, "event_archive").select(*SALE_FIELDS)
    feed_sales = sales(read_sales_feed(spark, data_dir)).select(*SALE_FIELDS)
    return aggregate_daily_sales(archived_sales.unionByName(feed_sales))


def region_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived monthly sales by store, state, region and chain."""
    stores = read_table(spark, data_dir, "store_directory")
    return aggregate_regional_sales(
        read_table(spark, data_dir, "event_archive"), stores
    )


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tender type breakdown per store and month from the event archive."""
    return compute_tender_shares(read_table(spark, data_dir, "event_archive"))


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily revenue series per store from the event archive."""
    return compute_revenue_trend(read_table(spark, data_dir, "event_archive"))


def local_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's sales by local weekday and hour, for staff planning."""
    stores = read_table(spark, data_dir, "store_directory")
    return aggregate_hourly_traffic(read_sales_feed(spark, data_dir), stores)


def operator_void_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cashier's voids and cancellations in the feed, with their peers' void rate."""
    return compute_void_rates(read_sales_feed(spark, data_dir))
