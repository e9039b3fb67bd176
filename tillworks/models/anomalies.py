"""Per-store anomaly scoring of sales, for loss prevention.

Most sales have no voids, returns or keyed entries, so means and standard deviations describe them
poorly. Each signal is instead scored by its surprisal: the negative log of the fraction of the
store's sales at or above the same level. A surprisal of 4.6 means one sale in a hundred.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillworks.functions import poslog
from tillworks.functions.values import array_sum, number, null_to_zero, safe_divide
from tillworks.operators.joins import lookup
from tillworks.operators.parsing import sales
from tillworks.session import materialize
from tillworks.sources.dataset import read_sales_feed

SIGNALS = (
    "amount",
    "discount_percent",
    "voided_lines",
    "returned_amount",
    "keyed_lines",
)

# Levels are about 13% apart, which bounds a store's histogram to a few hundred rows per signal.
_LEVELS_PER_E_FOLD = 8
# Weight of the chain-wide prior, in sales. Stabilises the estimates for small stores.
_CHAIN_PRIOR_WEIGHT = 20


def extract_sale_signals(messages: DataFrame) -> DataFrame:
    """Extract each sale's anomaly signals. All lines of a cancelled sale count as voided."""
    line_amounts = transform("lines.extended_discount_amount", number)
    amount = F.abs(number("tender_total"))
    discount = F.abs(number("transaction_discount_amount"))
    sales_df = sales(
        messages,
        employee_id=poslog.employee_id(),
        cancelled=poslog.is_cancelled(),
        lines=poslog.sale_lines("voided", "keyed"),
    )
    voided = F.filter("lines.voided", lambda is_voided: is_voided | col("cancelled"))
    return sales_df.select(
        "message_id",
        "retailstoreid",
        "workstationid",
        "employee_id",
        "barcode",
        amount.alias("amount"),
        safe_divide(100 * discount, amount + discount).alias("discount_percent"),
        size(voided).alias("voided_lines"),
        F.abs(array_sum(F.filter(line_amounts, lambda x: x < 0))).alias(
            "returned_amount"
        ),
        size(array_remove("lines.keyed", False)).alias("keyed_lines"),
    )


def score_sales(signals: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (the sum of the signals' surprisals) and ``top_signal``."""
    levels = (floor(log1p(null_to_zero(name)) * _LEVELS_PER_E_FOLD) for name in SIGNALS)
    binned_df = materialize(signals.withColumn("levels", array(*levels)))
    surprisals = transform(
        "levels",
        lambda level, signal_idx: col("surprise_of")[_place(signal_idx, level)],
    )
    max_surprisal = array_max("surprises")
    top_signal = lit(list(SIGNALS))[array_position("surprises", max_surprisal) - 1]
    return (
        lookup(binned_df, _compute_store_baselines(binned_df), ["retailstoreid"])
        .withColumn("surprises", surprisals)
        .select(
            *signals.columns,
            aggregate("surprises", lit(0.0), lambda acc, x: acc + x).alias(
                "anomaly_score"
            ),
            when(max_surprisal > 0, top_signal).alias("top_signal"),
        )
    )


def _place(signal_idx: Column, level: Column) -> Column:
    return level * len(SIGNALS) + signal_idx


def _compute_store_baselines(binned_df: DataFrame) -> DataFrame:
    """Build a map from (signal, level) to surprisal for each store."""
    histogram = (
        binned_df.select("retailstoreid", posexplode("levels").alias("signal", "level"))
        .groupBy("retailstoreid", "signal", "level")
        .count()
    )

    def count_tail_and_total(*partition_cols: str) -> tuple[Column, Column]:
        window = Window.partitionBy("signal", *partition_cols)
        return F.sum("count").over(window.orderBy(desc("level"))), F.sum("count").over(
            window
        )

    store_tail, store_total = count_tail_and_total("retailstoreid")
    chain_share = safe_divide(*count_tail_and_total())
    surprisal = log(
        (store_total + _CHAIN_PRIOR_WEIGHT)
        / (store_tail + _CHAIN_PRIOR_WEIGHT * chain_share)
    )
    entry = struct(_place(col("signal"), col("level")), "surprise")
    return (
        histogram.withColumn("surprise", surprisal)
        .groupBy("retailstoreid")
        .agg(map_from_entries(collect_list(entry)).alias("surprise_of"))
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the feed with its loss-prevention signals and anomaly score."""
    return score_sales(extract_sale_signals(read_sales_feed(spark, data_dir)))
