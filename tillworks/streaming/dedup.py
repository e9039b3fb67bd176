"""Streaming deduplication that never drops late-arriving data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, current_timestamp, lit, now
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.envelope import dedup_key
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.parsing import is_valid, parse_messages
from tillworks.schemas import MESSAGE_SCHEMA
from tillworks.session import new_work_folder
from tillworks.sources import topics
from tillworks.sources.dataset import read_feed
from tillworks.sources.storage import Location
from tillworks.sources.tables import Table
from tillworks.streaming.runtime import StreamReplay, start_foreach_batch

DEFAULT_HORIZON = "10 minutes"
# For replaying stored feeds, which are treated as arriving at once however long processing takes.
REPLAY_HORIZON = "365 days"

_LOADS_PER_EXPIRY = 16


class RecentKeys:
    """The dedup keys that a stream has emitted, each retained for exactly ``horizon``.

    The horizon is measured in processing time, from the batch that emitted the key. A watermark on
    publish time would drop sales from tills that were offline for days, and one on arrival time
    only advances when new messages arrive. If ``horizon`` is None, keys never expire.
    """

    def __init__(self, checkpoint: Location, horizon: str | None):
        path = (checkpoint / "recent_keys").path
        self.table = Table(
            checkpoint.spark, path, "dedup_key string, arrival timestamp"
        )
        self._is_recent = lit(True)
        if horizon is not None:
            self._is_recent = col("arrival") >= now() - lit(horizon).cast("interval")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row per ``dedup_key``, excluding keys seen within the horizon."""
        self.table.merge_small_loads(
            _LOADS_PER_EXPIRY, lambda keys: keys.filter(self._is_recent)
        )
        recent_keys = self.table.read().filter(self._is_recent)
        return deduplicate_by_key(batch_df).join(
            recent_keys.hint("merge"), "dedup_key", "anti"
        )

    @staticmethod
    def arriving_now(emitted: DataFrame) -> DataFrame:
        """Return the timestamped keys to append to ``table`` once a batch is committed."""
        return emitted.select("dedup_key", now().alias("arrival"))


def deduplicate_stream(messages: DataFrame, key: str, horizon: str | None) -> DataFrame:
    """Deduplicate a stream by ``key`` ahead of a downstream aggregation.

    Keys stay in the state store for at least ``horizon``, or indefinitely if it is None. Spark
    evicts them after about twice the horizon, once new rows have advanced the watermark.
    """
    if horizon is None:
        return messages.dropDuplicates([key])
    return (
        messages.withColumn("_arrival", current_timestamp())
        .withWatermark("_arrival", horizon)
        .dropDuplicatesWithinWatermark([key])
        .drop("_arrival")
    )


def deduplicate_map_side(messages: DataFrame, key: Column) -> DataFrame:
    """Deduplicate messages by ``key`` within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so a burst of redeliveries would otherwise all be
    parsed and then shuffled to the task that owns their key. Only the keys are sent to Python, so
    worker memory doesn't depend on payload size.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    # The result depends on other rows in the batch, so Spark must not reorder or repeat the UDF.
    return messages.filter(is_first.asNondeterministic()(key))


def parse_sales_stream(
    messages: DataFrame,
    horizon: str | None,
    *fields: str,
    detailed: bool = False,
    **extras: Column
) -> DataFrame:
    """Parse messages into valid, deduplicated sales with ``dedup_key``, ``fields`` and ``extras``."""
    output_cols = ["dedup_key", *fields, *extras]
    parsed = parse_messages(
        deduplicate_map_side(messages, dedup_key()), detailed=detailed, **extras
    )
    deduplicated = deduplicate_stream(
        parsed.select(*output_cols, "reject_reason"), "dedup_key", horizon
    )
    return deduplicated.filter(is_valid()).select(*output_cols)


def start_relay(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    horizon: str | None = DEFAULT_HORIZON,
    every: str | None = None,
) -> StreamingQuery:
    """Forward messages unchanged to a topic, dropping duplicate dedup keys within ``horizon``."""
    checkpoint_dir = Location(messages.sparkSession, checkpoint)
    target = Table(checkpoint_dir.spark, topic, MESSAGE_SCHEMA)
    recent_keys = RecentKeys(checkpoint_dir, horizon)
    target.create()

    def relay_batch(batch_df: DataFrame, load_id: str) -> None:
        load = target.append(
            recent_keys.unseen(batch_df.withColumn("dedup_key", dedup_key())), load_id
        )
        emitted = target.read([load]).withColumn("dedup_key", dedup_key())
        recent_keys.table.append(recent_keys.arriving_now(emitted), load_id)

    return start_foreach_batch(messages, relay_batch, checkpoint_dir, every)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed in two batches; return the message that reached the output topic per key."""
    topic = new_work_folder(spark, "relayed")
    checkpoint = new_work_folder(spark, "relay")
    replay = StreamReplay(read_feed(spark, data_dir), "message_id")
    replay.feed_to(lambda feed: start_relay(feed, topic, checkpoint, REPLAY_HORIZON))
    relayed = topics.read_topic(spark, topic)
    return relayed.select(dedup_key().alias("dedup_key"), "message_id", "publish_time")
