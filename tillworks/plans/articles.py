"""Line item reports: best sellers, markdowns, taxes and market basket analysis."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count,
    count_if,
    desc,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.functions import poslog, times
from tillworks.functions.values import (
    calendar_date,
    number,
    null_to_empty,
    safe_divide,
    total,
)
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tillworks.operators.joins import lookup
from tillworks.operators.parsing import sales
from tillworks.plans.stores import filter_dated_transactions
from tillworks.sources.dataset import read_sales_feed, read_table


def _explode_entries(sales_df: DataFrame, passthrough_col: str) -> DataFrame:
    """Explode each sale's ``entries``, flagging its first entry per ``key`` with ``opens``.

    Counting the flags gives the number of distinct sales per key without shuffling sale IDs.
    """
    previous_key = get("entries", col("place") - 1)["key"]
    is_first = ~col("entry.key").eqNullSafe(previous_key)
    return (
        sales_df.select(passthrough_col, sort_array("entries").alias("entries"))
        .select("*", posexplode("entries").alias("place", "entry"))
        .select(passthrough_col, "entry.*", is_first.alias("opens"))
    )


def rank_best_sellers(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's ``top_n`` SKUs by revenue, net of returns."""
    entries = transform(
        poslog.live_lines("sku"),
        lambda line: struct(
            line["sku"].alias("key"),
            number(line["extended_discount_amount"]).alias("amount"),
            number(line["quantity"]).alias("quantity"),
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["key"].isNotNull() & entry["amount"].isNotNull()
    )
    sku_totals = (
        _explode_entries(
            sales(messages, detailed=True, entries=valid_entries), "retailstoreid"
        )
        .groupBy("retailstoreid", col("key").alias("sku"))
        .agg(
            total("amount").alias("revenue"),
            total("quantity").alias("units"),
            count_if("opens").alias("baskets"),
        )
    )
    sort_order = [desc("revenue"), "sku"]
    top_skus = top_n_per_key(
        sku_totals, ["retailstoreid"], sort_order, top_n, "sku_rank"
    )
    return top_skus.select(
        "retailstoreid", "sku_rank", "sku", "revenue", "units", "baskets"
    )


def compute_tax_return(messages: DataFrame) -> DataFrame:
    """Sum the taxable amounts and tax of active lines by week, authority and rate."""

    def parse_tax_entry(tax: Column) -> Column:
        authority = tax["TaxAuthority"]
        percent, taxable_amount, tax_amount = (
            number(tax[field]) for field in ("Percent", "TaxableAmount", "Amount")
        )
        key = struct(authority.alias("tax_authority"), percent.alias("tax_percent"))
        return when(
            authority.isNotNull() & (percent + taxable_amount + tax_amount).isNotNull(),
            struct(
                key.alias("key"),
                taxable_amount.alias("base"),
                tax_amount.alias("amount"),
            ),
        )

    taxes = flatten(poslog.live_lines("taxes")["taxes"])
    sales_df = sales(
        messages,
        detailed=True,
        entries=array_compact(transform(taxes, parse_tax_entry)),
        week_start=times.week_start(calendar_date("businessdaydate")),
    )
    return (
        _explode_entries(sales_df.filter(col("week_start").isNotNull()), "week_start")
        .groupBy("week_start", "key.tax_authority", "key.tax_percent")
        .agg(
            count("*").alias("entries"),
            count_if("opens").alias("transactions"),
            total("base").alias("taxable_amount"),
            total("amount").alias("tax_amount"),
        )
    )


def compute_markdowns(events: DataFrame) -> DataFrame:
    """Compute markdowns from list price to paid price, per month and item type."""
    lines = (
        filter_dated_transactions(events)
        .select("month_start", inline("line_items"))
        .select(
            "month_start",
            null_to_empty("item_type").alias("item_type"),
            number("unit_list_price").alias("listed"),
            number("regular_sales_unit_price").alias("paid"),
            number("quantity").alias("quantity"),
        )
        .dropna()
    )

    def sum_line_values(price_col: str) -> Column:
        return F.sum(col(price_col) * col("quantity")).cast("decimal(32,4)")

    return (
        lines.groupBy("month_start", "item_type")
        .agg(
            count("*").alias("line_count"),
            count_if(col("paid") < col("listed")).alias("marked_down"),
            total("quantity").alias("units"),
            sum_line_values("listed").alias("list_value"),
            sum_line_values("paid").alias("paid_value"),
        )
        .withColumn(
            "markdown_rate",
            safe_divide(col("list_value") - col("paid_value"), "list_value"),
        )
    )


def _build_baskets(messages: DataFrame) -> tuple[DataFrame, int]:
    """Return weighted SKU baskets from active lines, and the count of sales with any such SKU."""
    items = poslog.live_lines("sku")["sku"]
    baskets = build_weighted_baskets(sales(messages, detailed=True, items=items))
    return baskets, baskets.agg(F.sum("copies")).first()[0] or 0


def find_frequent_pairs(messages: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return SKU pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets, basket_count = _build_baskets(messages)
    singletons, pairs = find_frequent_itemsets(baskets, min_baskets, max_size=2)
    itemset = col("itemset")
    pairs = pairs.select(
        itemset[0].alias("sku_a"), itemset[1].alias("sku_b"), "baskets"
    )
    for side in "ab":
        sku_counts = singletons.select(itemset[0], "baskets").toDF(
            f"sku_{side}", f"baskets_{side}"
        )
        pairs = lookup(pairs, sku_counts, [f"sku_{side}"])
    confidence = safe_divide("baskets", "baskets_a")
    lift = safe_divide(
        col("baskets").cast("double") * basket_count,
        col("baskets_a").cast("double") * col("baskets_b"),
    )
    pair_counts = pairs.select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b")
    return pair_counts.withColumns({"confidence": confidence, "lift": lift})


def find_frequent_bundles(
    messages: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    support_denominator: int = 1_000,
) -> DataFrame:
    """Return SKU sets in >= ``min_baskets`` baskets with support >= 1 / ``support_denominator``."""
    baskets, basket_count = _build_baskets(messages)
    threshold = max(min_baskets, -(-basket_count // support_denominator))
    return reduce(
        DataFrame.unionByName, find_frequent_itemsets(baskets, threshold, max_size)
    ).select(
        array_join("itemset", ",").alias("itemset"),
        size("itemset").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def top_skus_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten SKUs by revenue in the sales feed."""
    return rank_best_sellers(read_sales_feed(spark, data_dir))


def tax_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly tax totals per authority and rate from the sales feed."""
    return compute_tax_return(read_sales_feed(spark, data_dir))


def item_type_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markdowns from list price in the event archive, per month and item type."""
    return compute_markdowns(read_table(spark, data_dir, "event_archive"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs bought together in the sales feed, with support, confidence and lift."""
    return find_frequent_pairs(read_sales_feed(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four SKUs from the sales feed."""
    return find_frequent_bundles(read_sales_feed(spark, data_dir))
