"""Streaming jobs over loyalty service responses: sale-to-response matching and tier changes.

Both results depend on adjacent rows in a member's history, and rows may arrive days late. Keeping
full histories in the state store would put the house card, a hot key, into one value and one task.
Instead, each batch is appended to a narrow log, and only the affected ranges of history are
recomputed and upserted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions import poslog, times
from tillworks.operators.enrichment import parse_responses
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import Timeline, join_as_of
from tillworks.session import materialize, new_work_folder
from tillworks.sources.dataset import read_feed, read_table, stream_table
from tillworks.sources.tables import MANY_LOADS, KeyedTable, Table
from tillworks.streaming.dedup import parse_sales_stream
from tillworks.streaming.runtime import StreamReplay, start

_TIER_COLUMN = "loyalty_member_current_tier"


def _extract_responses(updates: DataFrame) -> DataFrame:
    """Return the non-delete updates with their tier and response time in epoch microseconds."""
    return parse_responses(updates.filter(col("response").isNotNull())).select(
        "member_key",
        unix_micros("response_time").alias("at"),
        "update_id",
        _TIER_COLUMN,
    )


class _BucketedLog:
    """An append-only log of a stream's rows, with their event time ``at`` and ``batch`` id.

    The log is partitioned by ``bucket``, so a batch reads only the partitions it affects.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, bucket: Column):
        columns = (
            f"{columns}, {_TIER_COLUMN} string, at bigint, batch bigint, bucket bigint"
        )
        self._table = Table(spark, path, columns, ["bucket"])
        self._bucket = bucket

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to the log and return the stored rows."""
        load_id = f"{batch_id:012d}"
        if self._table.has_load(load_id):
            # Force evaluation: a stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.merge_small_loads(MANY_LOADS)
        bucketed = batch_df.withColumns(
            {"batch": lit(batch_id), "bucket": self._bucket}
        )
        return self._table.read([self._table.append(bucketed, load_id)])

    def read(self) -> DataFrame:
        return self._table.read()


def _bucket_filter(df: DataFrame) -> Column:
    """Build a partition pruning filter. Buckets are days or member groups, so few are collected."""
    return col("bucket").isin(
        [row.bucket for row in df[["bucket"]].distinct().collect()]
    )


class SaleResponseJoin:
    """Joins each member's sales to the first response within ``within_seconds`` after the sale.

    A stream-stream join would pair every sale of a high-volume member with every response in
    range, and would need a watermark to emit unmatched sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within_seconds: int = 600,
        horizon: str | None = None,
    ):
        sale_schema = (
            "dedup_key string, member_key string, barcode string, update_id bigint"
        )
        self.within = within_seconds * times.SECOND
        # A sale and its response fall in the same time bin (cell) or in adjacent ones.
        self._cell = floor(col("at") / (self.within + times.SECOND))
        self._log = _BucketedLog(
            spark, f"{path}/_log", sale_schema, self._bucket(self._cell)
        )
        self._matches = KeyedTable(
            spark,
            path,
            f"{sale_schema}, delay_us bigint, {_TIER_COLUMN} string",
            ["dedup_key"],
        )
        self.horizon = horizon

    def start(
        self, messages: DataFrame, updates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        end_time_us = unix_micros(poslog.end_time())
        sales = parse_sales_stream(
            messages, self.horizon, "member_key", "barcode", at=end_time_us
        ).dropna()
        events = sales.unionByName(
            _extract_responses(updates), allowMissingColumns=True
        )
        writer = events.writeStream.foreachBatch(self._apply)
        return start(writer, self._matches.folder / "_checkpoint", every)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        nearby_cells = explode(sequence(self._cell - 1, self._cell + 1)).alias("cell")
        affected_keys = (
            self._log.record(batch_df, batch_id)
            .select("member_key", nearby_cells)
            .distinct()
        )
        affected_keys = materialize(
            affected_keys.withColumn("bucket", self._bucket(col("cell")))
        )
        candidates = (
            self._log.read()
            .filter(_bucket_filter(affected_keys))
            .withColumn("cell", self._cell)
        )
        affected = lookup(
            candidates, affected_keys.drop("bucket"), ["member_key", "cell"], "semi"
        )
        affected = affected.withColumn("fresh", col("batch") == batch_id)
        self._matches.upsert(self._changed_matches(affected), batch_id)

    def _bucket(self, cell: Column) -> Column:
        """Map a time bin to its bucket, which spans roughly one day."""
        return floor(cell / max(times.DAY // (self.within + times.SECOND), 1))

    def _changed_matches(self, events: DataFrame) -> DataFrame:
        """Join sales to their next response, keeping rows where either side is new in this batch."""
        events = events.withColumn("time", timestamp_micros("at"))
        is_sale = col("update_id").isNull()
        sales = events.filter(is_sale).select(
            "dedup_key", "member_key", "barcode", "time", "fresh"
        )
        response = struct("at", "update_id", _TIER_COLUMN, "fresh")
        responses = events.filter(~is_sale).withColumn("next", response)
        next_response = col("next")
        delay = next_response["at"] - unix_micros("time")
        match_cols = {
            "update_id": next_response["update_id"],
            "delay_us": delay,
            _TIER_COLUMN: next_response[_TIER_COLUMN],
        }
        matches = join_as_of(
            sales,
            responses,
            ["member_key"],
            "time",
            "next",
            ["update_id"],
            look_ahead=True,
        )
        in_window = delay <= self.within
        return matches.filter(
            col("fresh") | (next_response["fresh"] & in_window)
        ).withColumns(
            {name: when(in_window, value) for name, value in match_cols.items()}
        )


class TierChanges:
    """Tracks responses whose tier differs from the member's previous response.

    Late responses are applied in event-time order, which may update or retract the next change.
    Members are hashed into ``buckets`` partitions; this number must never change for a table.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self._bucket = pmod(xxhash64("member_key"), buckets)
        update_schema = "update_id bigint, member_key string"
        self._log = _BucketedLog(spark, f"{path}/_log", update_schema, self._bucket)
        # Also stores each member's first response, so it supports point-in-time tier lookups.
        self._changes = KeyedTable(
            spark,
            path,
            f"{update_schema}, changed_at timestamp, from_tier string, to_tier string, bucket bigint",
            ["member_key", "update_id"],
            partition_by=["bucket"],
        )

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = (
            _extract_responses(updates)
            .filter(col(_TIER_COLUMN) != "")
            .writeStream.foreachBatch(self._apply)
        )
        return start(writer, self._changes.folder / "_checkpoint", every)

    def read(self) -> DataFrame:
        return self._changes.read().filter(col("from_tier").isNotNull()).drop("bucket")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_responses = self._log.record(batch_df, batch_id)
        timeline = Timeline.by_time(["member_key"], "changed_at", "update_id")
        timeline, affected = timeline.balanced(self._affected(new_responses))
        recomputed = timeline.with_previous(affected, "from_tier", "to_tier")
        is_unchanged = col("from_tier").eqNullSafe(col("to_tier"))
        upserts = recomputed.filter(
            col("reopened").isNotNull() & (~is_unchanged | col("stored"))
        )
        metadata_cols = {"withdrawn": is_unchanged, "bucket": self._bucket}
        self._changes.upsert(upserts.withColumns(metadata_cols), batch_id)

    def _affected(self, new_responses: DataFrame) -> DataFrame:
        """Return affected members' responses since their earliest new one, plus their prior tier."""
        changed_at = timestamp_micros("at")
        affected_members = new_responses.groupBy("member_key").agg(
            F.min(changed_at).alias("since")
        )
        earliest = new_responses.select(F.min("at")).first()[0]
        in_buckets = _bucket_filter(new_responses)

        def join_affected_members(df: DataFrame) -> DataFrame:
            return lookup(
                df.filter(in_buckets), affected_members, ["member_key"], "inner"
            )

        existing = self._changes.read(join_affected_members).withColumn(
            "stored", lit(True)
        )
        recent = join_affected_members(
            self._log.read().filter(col("at") >= earliest)
        ).withColumns(
            {
                "changed_at": changed_at,
                "to_tier": col(_TIER_COLUMN),
                "stored": lit(False),
            }
        )
        # Rows before the recomputed range share the null group, whose latest row is the prior tier.
        recompute_id = when(col("changed_at") >= col("since"), col("update_id"))
        return (
            existing.unionByName(recent, allowMissingColumns=True)
            .groupBy("member_key", recompute_id.alias("reopened"))
            .agg(
                F.max(struct("changed_at", "update_id", "to_tier", "stored")).alias(
                    "answer"
                )
            )
            .select("member_key", "reopened", "answer.*")
        )


def stream_sale_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and loyalty responses; return each member sale with its response, if any."""
    response_join = SaleResponseJoin(spark, new_work_folder(spark, "answered-sales"))
    updates = stream_table(spark, data_dir, "loyalty_updates")
    response_join.start(
        read_feed(spark, data_dir, streaming=True), updates
    ).awaitTermination()
    return response_join.read()


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loyalty responses in two out-of-order batches; return the actual tier changes."""
    changes = TierChanges(spark, new_work_folder(spark, "tier-changes"))
    StreamReplay(read_table(spark, data_dir, "loyalty_updates"), "update_id").feed_to(
        changes.start
    )
    return changes.read()
