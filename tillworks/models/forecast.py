"""Daily transaction forecasts per store.

A store's forecast is its weekly level times its day-of-week profile. The level is an exponentially
weighted mean of past weeks, rescaled to the chain's latest weeks to remove stale seasonal effects.
The profile is the store's own, shrunk towards the chain-wide profile when the store has few sales.
The decay factor and shrinkage weight are tuned by backtesting on the last days before the cutoff.
"""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillworks.functions.values import null_to_zero, safe_divide
from tillworks.plans.stores import filter_dated_transactions
from tillworks.session import materialize
from tillworks.sources.dataset import read_table

_STORE_DAY_KEYS = ["retailstoreid", "business_date"]
_HYPERPARAMETER_COLUMNS = ["fade", "pull"]
# Hyperparameter grid. The decay factor is a week's weight relative to the next; the shrinkage
# weight is the pseudo-count of sales given to the chain-wide day-of-week profile.
_DECAY_FACTORS = (0.95, 0.85, 0.7, 0.5)
_SHRINKAGE_WEIGHTS = (3_000.0, 300.0, 30.0)
_LATEST_WEEKS = 4


def forecast_traffic(events: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Forecast each store's traffic for ``horizon`` days from ``cutoff``, using only earlier days.

    Returns the ``forecast``, the ``actual`` count and a seasonal naive ``baseline`` that repeats
    the last known week.
    """
    daily_df = materialize(
        filter_dated_transactions(events)
        .groupBy(*_STORE_DAY_KEYS)
        .agg(count("*").alias("actual"))
    )
    param_grid = list(product(_DECAY_FACTORS, _SHRINKAGE_WEIGHTS))
    best = (
        _forecast_param_grid(daily_df, cutoff - timedelta(horizon), horizon, param_grid)
        .groupBy(*_HYPERPARAMETER_COLUMNS)
        .agg(F.round(F.sum((col("forecast") - col("actual")) ** 2), 3).alias("error"))
        .orderBy("error", *map(desc, _HYPERPARAMETER_COLUMNS))
        .first()
    )
    baseline_df = daily_df.toDF("retailstoreid", "same_weekday", "baseline")
    weekday = pmod(datediff("business_date", lit(cutoff)), lit(7))
    return (
        _forecast_param_grid(
            daily_df,
            cutoff,
            horizon,
            [(best.fade, best.pull) if best else param_grid[0]],
        )
        .withColumn("same_weekday", date_add(lit(cutoff), weekday - 7))
        .join(baseline_df, ["retailstoreid", "same_weekday"], "left")
        .select(
            *_STORE_DAY_KEYS,
            "actual",
            null_to_zero("baseline").alias("baseline"),
            "forecast",
        )
    )


def _forecast_param_grid(
    daily_df: DataFrame,
    cutoff: date,
    horizon: int,
    param_grid: list[tuple[float, float]],
) -> DataFrame:
    """Return the forecast and actual count per hyperparameter combination, store and day."""
    store_stats = _aggregate_store_sales(daily_df, cutoff, param_grid)
    by_weekday = array(*(F.sum(col("by_weekday")[day]) for day in range(7)))
    chain_stats = store_stats.groupBy(*_HYPERPARAMETER_COLUMNS).agg(
        by_weekday.alias("chain_by_weekday"),
        F.sum("faded").alias("chain_faded"),
        safe_divide(F.sum("latest_level"), F.sum("level")).alias("season"),
    )
    weekday = col("ahead") % 7
    shrinkage = col("pull")
    chain_share = safe_divide(col("chain_by_weekday")[weekday], "chain_faded")
    share = (col("by_weekday")[weekday] + shrinkage * chain_share) / (
        col("faded") + shrinkage
    )
    return (
        store_stats.join(chain_stats, _HYPERPARAMETER_COLUMNS)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            *_HYPERPARAMETER_COLUMNS,
            "retailstoreid",
            date_add(lit(cutoff), "ahead").alias("business_date"),
            F.round(null_to_zero(col("level") * col("season") * share), 6).alias(
                "forecast"
            ),
        )
        .join(daily_df, _STORE_DAY_KEYS, "left")
        .fillna(0, ["actual"])
    )


def _aggregate_store_sales(
    daily_df: DataFrame, cutoff: date, param_grid: list[tuple[float, float]]
) -> DataFrame:
    """Aggregate sales before the cutoff per hyperparameter combination and store.

    Returns decay-weighted sales by weekday, indexed from the cutoff's weekday, along with the
    decay-weighted and recent weekly levels.
    """
    day_offset = datediff("business_date", lit(cutoff))
    weeks_ago = floor((-day_offset - 1) / 7)
    decay = col("fade")
    weeks = col("weeks")
    weighted = col("actual") * decay**weeks_ago

    def sum_where(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    grid = array(*(struct(*map(lit, params)) for params in param_grid))
    weekday_sums = (
        sum_where(pmod(day_offset, lit(7)) == day, weighted) for day in range(7)
    )
    return (
        daily_df.filter(day_offset < 0)
        .select("*", inline(grid).alias(*_HYPERPARAMETER_COLUMNS))
        .groupBy(*_HYPERPARAMETER_COLUMNS, "retailstoreid")
        .agg(
            array(*weekday_sums).alias("by_weekday"),
            F.sum(weighted).alias("faded"),
            sum_where(weeks_ago < _LATEST_WEEKS, col("actual")).alias("latest"),
            (F.max(weeks_ago) + 1).alias("weeks"),
        )
        .withColumn("level", col("faded") * (1 - decay) / (1 - decay**weeks))
        .withColumn("latest_level", col("latest") / least(weeks, lit(_LATEST_WEEKS)))
    )


def store_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 19)
) -> DataFrame:
    """Return each store's forecast and actual daily transactions for two weeks from the cutoff."""
    return forecast_traffic(read_table(spark, data_dir, "event_archive"), cutoff)
