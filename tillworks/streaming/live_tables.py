"""Aggregate tables updated incrementally from the POS feed, including arbitrarily late sales.

Each is a streaming aggregation without a watermark. Spark partially aggregates in each task before
the shuffle, keeps running totals in the state store, and emits only the groups a batch updated.
Output rows hold totals rather than deltas, so reprocessing a batch is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    size,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions import poslog, times
from tillworks.functions.values import (
    TOTAL_TYPE,
    number,
    null_to_empty,
    safe_divide,
    total,
)
from tillworks.operators.parsing import is_valid, parse_documents
from tillworks.session import new_work_folder
from tillworks.sources.dataset import read_feed
from tillworks.sources.tables import KeyedTable
from tillworks.streaming.dedup import (
    parse_sales_stream,
    deduplicate_stream,
    deduplicate_map_side,
)
from tillworks.streaming.runtime import StreamReplay, start


class LiveTable(ABC):
    """A table maintained by a streaming query, with the checkpoint stored in the table's folder.

    Duplicates are dropped for ``horizon`` after the first occurrence. With None they are always
    dropped, at the cost of keeping every ID in state.
    """

    columns: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str, horizon: str | None = None):
        self.table = KeyedTable(spark, path, self.columns, self.keys)
        self.horizon = horizon

    @abstractmethod
    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with one table row per group."""

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        update_writer = self.aggregate(messages_df).writeStream.outputMode("update")
        writer = update_writer.foreachBatch(self.table.upsert)
        return start(writer, self.table.folder / "_checkpoint", every)

    def read(self) -> DataFrame:
        return self.table.read()


def _parse_timestamped_sales(
    messages_df: DataFrame, horizon: str | None, *fields: str, **extra_cols: Column
) -> DataFrame:
    common_cols = {"end_time": poslog.end_time(), "paid": number("tender_total")}
    return parse_sales_stream(
        messages_df, horizon, *fields, **common_cols, **extra_cols
    )


class HourlySales(LiveTable):
    """Sales per store and UTC hour, by event time rather than arrival time."""

    columns = f"""retailstoreid string, hour_start timestamp,
        transactions bigint, line_count bigint, revenue {TOTAL_TYPE}"""
    keys = ("retailstoreid", "hour_start")

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        return (
            _parse_timestamped_sales(
                messages_df,
                self.horizon,
                "retailstoreid",
                lines=size(poslog.sale_lines()),
            )
            .filter(col("end_time").isNotNull())
            .groupBy(
                "retailstoreid",
                times.floor_timestamp("end_time", times.HOUR).alias("hour_start"),
            )
            .agg(
                count("*").alias("transactions"),
                F.sum("lines").alias("line_count"),
                total("paid").alias("revenue"),
            )
        )


class MemberSpend(LiveTable):
    """Transaction count, total spend, and first and last purchase time per member."""

    columns = f"""member_key string, transactions bigint, spend {TOTAL_TYPE},
        first_purchase timestamp, last_purchase timestamp"""
    keys = ("member_key",)

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        return (
            _parse_timestamped_sales(messages_df, self.horizon, "member_key")
            .filter(col("member_key").isNotNull())
            .groupBy("member_key")
            .agg(
                count("*").alias("transactions"),
                total("paid").alias("spend"),
                F.min("end_time").alias("first_purchase"),
                F.max("end_time").alias("last_purchase"),
            )
        )


class RejectAlerts(LiveTable):
    """Alerts for 30-minute sliding windows in which a store reaches the rejection thresholds.

    An alert is retracted if valid messages arriving later bring the rate below the threshold.
    """

    columns = """store_key string, window_start timestamp,
        messages bigint, rejected bigint, reject_rate double"""
    keys = ("store_key", "window_start")
    window = "30 minutes"
    slide = "10 minutes"
    min_rejected = 2
    min_rate = 0.25

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        validation_df = parse_documents(
            deduplicate_map_side(messages_df, col("message_id"))
        ).select(
            "message_id",
            "publish_time",
            null_to_empty("ordering_key").alias("store_key"),
            is_valid().alias("valid"),
        )
        return (
            deduplicate_stream(validation_df, "message_id", self.horizon)
            .groupBy("store_key", F.window("publish_time", self.window, self.slide))
            .agg(
                count("*").alias("messages"), count_if(~col("valid")).alias("rejected")
            )
            # The count never decreases, so a window below this threshold has no alert to retract.
            .filter(col("rejected") >= self.min_rejected)
            .withColumn("window_start", col("window.start"))
            .withColumn("reject_rate", safe_divide("rejected", "messages"))
            .withColumn("withdrawn", col("reject_rate") < self.min_rate)
        )


class TillSessions(LiveTable):
    """Sessions per till: consecutive sales no more than five minutes apart.

    Spark's session windows need a watermark, which would drop late sales and delay the latest
    session. Instead, the stream aggregates each till's sales into five-minute buckets, which are
    merged into sessions on read. Sales in the same bucket always share a session, and the number
    of buckets per till is bounded by the time range covered.
    """

    columns = f"""retailstoreid string, workstationid string, cell timestamp,
        first_sale timestamp, last_sale timestamp, transactions bigint, revenue {TOTAL_TYPE}"""
    till = ("retailstoreid", "workstationid")
    keys = (*till, "cell")
    longest_pause = 300 * times.SECOND

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        return (
            _parse_timestamped_sales(messages_df, self.horizon, *self.till)
            .filter(col("end_time").isNotNull())
            .groupBy(
                *self.till,
                times.floor_timestamp("end_time", self.longest_pause).alias("cell"),
            )
            .agg(
                F.min("end_time").alias("first_sale"),
                F.max("end_time").alias("last_sale"),
                count("*").alias("transactions"),
                total("paid").alias("revenue"),
            )
        )

    def read(self) -> DataFrame:
        till_window = Window.partitionBy(*self.till).orderBy("cell")
        gap_micros = unix_micros("first_sale") - unix_micros(
            lag("last_sale").over(till_window)
        )
        return (
            self.table.read()
            .withColumn("opens", gap_micros > self.longest_pause)
            .withColumn("session", count_if("opens").over(till_window))
            .groupBy(*self.till, "session")
            .agg(
                F.min("first_sale").alias("session_start"),
                F.max("last_sale").alias("session_end"),
                F.sum("transactions").alias("transactions"),
                total("revenue").alias("revenue"),
            )
            .drop("session")
        )


class HeavyHitterArticles(LiveTable):
    """SKUs on at least 0.5% of all live sale lines, tracked in a single fixed-size top-k sketch.

    The sketch's count error is below 0.03% of all lines, so a reporting threshold of 0.45%
    includes every SKU above 0.5% and none below 0.4%.
    """

    columns = "scope string, leaders array<struct<item:string,count:bigint>>, total_lines bigint"
    keys = ("scope",)
    counters = 10_000
    reported_share = 0.0045

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        skus = array_compact(poslog.live_lines("sku")["sku"])
        max_items = lit(int(2 / self.reported_share))
        top_skus = call_function(
            "approx_top_k", col("sku"), max_items, lit(self.counters)
        )
        return (
            parse_sales_stream(messages_df, self.horizon, detailed=True, skus=skus)
            .select(explode("skus").alias("sku"))
            .agg(top_skus.alias("leaders"), count("*").alias("total_lines"))
            .withColumn("scope", lit("chain"))
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .select(inline("leaders").alias("sku", "lines_estimate"), "total_lines")
            .filter(col("lines_estimate") >= col("total_lines") * self.reported_share)
        )


def _stream_feed_to_table(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    live_table = table_cls(spark, new_work_folder(spark, "live-table"))
    live_table.start(read_feed(spark, data_dir, streaming=True)).awaitTermination()
    return live_table.read()


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of sales per store and hour, and return it."""
    return _stream_feed_to_table(HourlySales, spark, data_dir)


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of reject-rate alerts; return the active alerts."""
    return _stream_feed_to_table(RejectAlerts, spark, data_dir)


def stream_till_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the sales sessions for each till."""
    return _stream_feed_to_table(TillSessions, spark, data_dir)


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the heavy-hitter SKUs with estimated line counts."""
    return _stream_feed_to_table(HeavyHitterArticles, spark, data_dir)


def stream_member_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, with a restart halfway, into a table of member spend, and return it."""
    spend_table = MemberSpend(spark, new_work_folder(spark, "member-spend"))
    StreamReplay(read_feed(spark, data_dir), "message_id").feed_to(spend_table.start)
    return spend_table.read()
