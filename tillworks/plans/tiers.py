"""Reports from tier history, which has a row per purchase whether or not the tier changed.

Regular windows here run over daily or weekly aggregates per party, which bounds partition size.
Event-level windows use a bucketed timeline, because the house card is a heavily skewed key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from tillworks.functions import times
from tillworks.functions.values import null_to_zero, safe_divide
from tillworks.operators.ordered import Timeline
from tillworks.schemas import TIER_FIELDS
from tillworks.session import new_work_folder
from tillworks.sources.dataset import read_table
from tillworks.sources.tables import Table

# The loyalty programme's tiers, from lowest to highest.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")

_TIME_COLUMN = "loyalty_event_time"
_TIER_COLUMN = "loyalty_member_current_tier"
_EVENT_ORDER = (_TIME_COLUMN, *TIER_FIELDS[1:])


def filter_attributable_rows(tier_history: DataFrame) -> DataFrame:
    """Keep rows with a party ID and an event time, which excludes those from invalid responses."""
    return tier_history.filter((col("party_id") != "") & col(_TIME_COLUMN).isNotNull())


def _build_party_timeline(tier_history: DataFrame) -> tuple[Timeline, DataFrame]:
    """Return a balanced per-party timeline and the deduplicated events.

    All rows of a load share one timestamp, so per-minute buckets can be skewed.
    """
    events = filter_attributable_rows(tier_history).distinct()
    return Timeline.by_time(["party_id"], *_EVENT_ORDER).balanced(events)


def _get_period_end_tiers(events: DataFrame, period: Column) -> DataFrame:
    """Return each party's last ``tier`` per active ``period``, with its next period and tier."""
    party_window = Window.partitionBy("party_id").orderBy("period")
    return (
        events.groupBy("party_id", period.alias("period"))
        .agg(F.max(struct(*_EVENT_ORDER))[_TIER_COLUMN].alias("tier"))
        .withColumns(
            {
                f"next_{name}": lead(name).over(party_window)
                for name in ("period", "tier")
            }
        )
    )


def _last_event_date(events: DataFrame) -> Column:
    return events.select(times.utc_date(F.max(_TIME_COLUMN))).scalar()


def get_current_tiers(tier_history: DataFrame) -> DataFrame:
    """Return each party's latest account, status and tier, with its event time range and count."""
    return (
        filter_attributable_rows(tier_history)
        .distinct()
        .groupBy("party_id")
        .agg(
            F.max(struct(*_EVENT_ORDER)).alias("last"),
            F.min(_TIME_COLUMN).alias("first_event_time"),
            count("*").alias("events"),
        )
        .select(
            "party_id",
            "last.loyalty_acct_id",
            "last.loyalty_member_status",
            f"last.{_TIER_COLUMN}",
            "first_event_time",
            col(f"last.{_TIME_COLUMN}").alias("last_event_time"),
            "events",
        )
    )


def tier_periods(tier_history: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per continuous period a party spends in a tier."""
    is_period_start = ~col("from_tier").eqNullSafe(col(_TIER_COLUMN))
    timeline, events = _build_party_timeline(tier_history)
    numbered = timeline.with_run_number(events, "own_period", "from_tier", _TIER_COLUMN)
    # Duplicate each period's first event into the previous period to supply its valid_to.
    event_period = col("own_period").cast("int")
    lookback = (is_period_start & (event_period > 1)).cast("int")
    is_in_period = col("period_no") == event_period
    valid_to = F.min(when(~is_in_period, col(_TIME_COLUMN)))
    return (
        numbered.withColumn(
            "period_no", explode(sequence(event_period - lookback, event_period))
        )
        .withColumn(
            "tier", when(is_in_period, col(_TIER_COLUMN)).otherwise(col("from_tier"))
        )
        .groupBy("party_id", "period_no", "tier")
        .agg(
            F.min(_TIME_COLUMN).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            count_if(is_in_period).alias("events"),
        )
    )


def build_transition_matrix(tier_history: DataFrame) -> DataFrame:
    """Count monthly tier transitions, and mismatches between reported and observed previous tier."""
    is_mismatch = col("loyalty_member_previous_tier") != col("from_tier")
    from_tier_total = F.sum("transitions").over(
        Window.partitionBy("month_start", "from_tier")
    )
    timeline, events = _build_party_timeline(tier_history)
    return (
        timeline.with_previous(events, "from_tier", _TIER_COLUMN)
        .filter(col("from_tier").isNotNull())
        .groupBy(
            times.month_start(times.utc_date(_TIME_COLUMN)).alias("month_start"),
            "from_tier",
            col(_TIER_COLUMN).alias("to_tier"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("party_id").alias("parties"),
            count_if(is_mismatch).alias("contradicted"),
        )
        .withColumn("transition_share", safe_divide("transitions", from_tier_total))
    )


def count_daily_population(tier_history: DataFrame, active_days: int = 30) -> DataFrame:
    """Count the total and active parties in each tier at the end of each day.

    Each end-of-day tier record emits +1 on its start date and -1 when it ends or becomes inactive.
    Only the running totals are exploded to daily rows, which avoids a row per party and day.
    """
    events = filter_attributable_rows(tier_history)
    start_date = col("period")
    end_date = col("next_period")
    inactive_date = least(end_date, date_add(start_date, active_days))
    deltas = (
        struct(
            day.alias("day"),
            lit(total_delta).alias("standing"),
            lit(active_delta).alias("active"),
        )
        for day, total_delta, active_delta in [
            (start_date, 1, 1),
            (end_date, -1, 0),
            (inactive_date, 0, -1),
        ]
    )
    tier_window = Window.partitionBy("tier").orderBy("day")
    running_totals = (
        _get_period_end_tiers(events, times.utc_date(_TIME_COLUMN))
        .select("tier", inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy("tier", "day")
        .agg(F.sum("standing").alias("standing"), F.sum("active").alias("active"))
        .select(
            "tier",
            "day",
            F.sum("standing").over(tier_window).alias("parties"),
            F.sum("active").over(tier_window).alias("active_parties"),
            date_sub(lead("day").over(tier_window), 1).alias("until"),
        )
        .withColumn("until", least("until", _last_event_date(events)))
    )
    as_of_date = explode(sequence("day", "until")).alias("as_of_date")
    non_empty_ranges = running_totals.filter(
        (col("parties") > 0) & (col("day") <= col("until"))
    )
    return non_empty_ranges.select(as_of_date, "tier", "parties", "active_parties")


def compute_cohort_retention(tier_history: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new parties that is active in each later week."""
    events = filter_attributable_rows(tier_history)
    week = times.week_start(times.utc_date(_TIME_COLUMN))
    cohorts = (
        events.select("party_id", week.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("party_id")))
        .groupBy(
            "cohort_week",
            times.weeks_between("cohort_week", "week").alias("week_offset"),
        )
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week_offset", "count"))).alias(
                "active"
            )
        )
        .withColumn(
            "last_offset", times.weeks_between("cohort_week", _last_event_date(events))
        )
    )
    cohort_size = col("active")[0]
    active_count = null_to_zero(col("active")[col("week_offset")])
    return cohorts.withColumn(
        "week_offset", explode(sequence(lit(0), "last_offset"))
    ).select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_parties"),
        safe_divide(active_count, cohort_size).alias("retention"),
    )


def forecast_tier_population(tier_history: DataFrame, weeks: int = 13) -> DataFrame:
    """Forecast the weekly number of parties per tier from historical transition rates.

    Uses a Markov chain over end-of-week tiers. Weeks without events count as self-transitions and
    are derived from date differences, which avoids a row per party and week.
    """
    events = filter_attributable_rows(tier_history).filter(
        col(_TIER_COLUMN).isin(*TIERS)
    )
    is_latest = col("next_period").isNull()
    gap_end = coalesce(date_sub("next_period", 7), _last_event_date(events))
    weekly_tiers = _get_period_end_tiers(
        events, times.week_start(times.utc_date(_TIME_COLUMN))
    )
    weekly_tiers = weekly_tiers.withColumn(
        "stays", times.weeks_between("period", gap_end)
    )

    def estimate_probability(source: str, target: str) -> Column:
        is_source_tier = col("tier") == source
        gap_weeks = null_to_zero(F.sum(when(is_source_tier, col("stays"))))
        transitions = count_if(is_source_tier & (col("next_tier") == target))
        same_tier = int(source == target)
        rate = safe_divide(
            transitions + gap_weeks * same_tier,
            count_if(is_source_tier & ~is_latest) + gap_weeks,
        )
        return coalesce(rate, lit(float(same_tier)))

    current_counts = (
        count_if(is_latest & (col("tier") == tier)).cast("double") for tier in TIERS
    )
    probabilities = (
        array(*(estimate_probability(source, target) for source in TIERS))
        for target in TIERS
    )
    markov_chain = weekly_tiers.agg(
        array(*current_counts).alias("today"), array(*probabilities).alias("inflows")
    )

    def apply_transitions(counts: Column, _: Column) -> Column:
        return transform(
            "inflows",
            lambda rates: sum(counts[i] * rates[i] for i in range(len(TIERS))),
        )

    expected_counts = aggregate(
        array_repeat(lit(0), "weeks_ahead"), "today", apply_transitions
    )
    counts_by_tier = explode(map_from_arrays(lit(list(TIERS)), expected_counts))
    return markov_chain.withColumn(
        "weeks_ahead", explode(sequence(lit(0), lit(weeks)))
    ).select("weeks_ahead", counts_by_tier.alias("tier", "expected_parties"))


def member_current_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's latest known account, status and tier."""
    return get_current_tiers(read_table(spark, data_dir, "tier_archive"))


def member_tier_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each member's tier validity periods to a table and return its contents."""
    periods = tier_periods(read_table(spark, data_dir, "tier_archive"))
    table = Table(spark, new_work_folder(spark, "tier-periods"), periods.schema)
    table.append(periods)
    return table.read()


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly tier transitions from the tier archive."""
    return build_transition_matrix(read_table(spark, data_dir, "tier_archive"))


def tier_population_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day member counts per tier, both total and active in the last 30 days."""
    return count_daily_population(read_table(spark, data_dir, "tier_archive"))


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for each member cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, "tier_archive"))


def tier_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the tier distribution of current members over the next 13 weeks."""
    return forecast_tier_population(read_table(spark, data_dir, "tier_archive"))
