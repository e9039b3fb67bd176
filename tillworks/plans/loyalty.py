"""Maintain the loyalty response table and enrich sales with loyalty data."""

from collections.abc import Mapping
from functools import lru_cache
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from tillworks.functions import times
from tillworks.functions.values import number, null_to_empty, safe_divide, total
from tillworks.operators import enrichment
from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import join_as_of
from tillworks.operators.parsing import sales
from tillworks.schemas import LOYALTY_FIELDS, REQUEST_FIELDS
from tillworks.session import new_work_folder
from tillworks.sources.dataset import read_sales_feed, read_table
from tillworks.sources.tables import MANY_LOADS, Table

_MEMBERSHIP_FIELDS = (
    "party_id",
    "loyalty_member_status",
    "loyalty_member_current_tier",
)


class ResponseTable:
    """Table of the latest loyalty response per member, supporting out-of-order upserts.

    Deleted members keep a tombstone row so that an older update cannot restore them. A merge
    appends rows only for the updated members, and reads deduplicate to the latest row per member.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "member_key string, response string, update_id bigint, response_time timestamp"
        self._table = Table(spark, path, schema, linger=True)

    def exists(self) -> bool:
        return bool(self._table.loads())

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows, keeping the latest ``response_time``, then the highest ``update_id``.

        Rows without these two columns are an initial snapshot, which any update supersedes.
        """
        aligned_updates = self._table.read([]).unionByName(
            updates, allowMissingColumns=True
        )
        self._table.append(self._newest(aligned_updates))
        self._table.merge_small_loads(MANY_LOADS, self._newest)

    def read(self) -> DataFrame:
        is_tombstone = col("update_id").isNotNull() & col("response").isNull()
        return self._newest(self._table.read()).filter(~is_tombstone)

    def lookup(self) -> enrichment.Enricher:
        """Return an enricher that reflects later merges, rereading the table only on change."""
        get_enricher = lru_cache(maxsize=1)(
            lambda _: enrichment.make_lookup_enricher(self.read())
        )
        return lambda sales_df: get_enricher(tuple(self._table.loads()))(sales_df)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        sort_order = map(desc_nulls_last, ("response_time", "update_id", "response"))
        return first_per_key(df, ["member_key"], list(sort_order))


def join_membership_as_of(
    sales_df: DataFrame, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each sale to its member's party, status and tier as of the sale's publish time.

    ``origin`` identifies the matched version: an ``update``, a deletion (``removed``), the
    ``snapshot`` that precedes all updates, or ``none``.
    """
    origin = when(col("response").isNull(), "removed").otherwise("update")
    # Snapshot rows have a null timestamp, so they sort before every update.
    responses = updates.withColumn("origin", origin).dropDuplicates(["update_id"])
    responses = responses.unionByName(
        snapshot.withColumn("origin", lit("snapshot")), allowMissingColumns=True
    )
    versions = enrichment.parse_responses(responses).select(
        "member_key",
        "update_id",
        col("response_time").alias("publish_time"),
        struct("origin", "update_id", *_MEMBERSHIP_FIELDS).alias("held"),
    )
    sales_df = sales_df.select("message_id", "member_key", "publish_time")
    return join_as_of(
        sales_df, versions, ["member_key"], "publish_time", "held", ["update_id"]
    ).select(
        "message_id",
        "member_key",
        coalesce("held.origin", lit("none")).alias("origin"),
        "held.update_id",
        *(null_to_empty(f"held.{name}").alias(name) for name in _MEMBERSHIP_FIELDS),
    )


def aggregate_tier_spend(sales_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate sales, members, revenue and discounts by current tier and status.

    Sales are pre-aggregated by member so that the house card, a hot key, joins as a single row.
    """
    member_totals = sales_df.groupBy("member_key").agg(
        count("*").alias("transactions"),
        count(number("tender_total")).alias("priced"),
        total(number("tender_total")).alias("revenue"),
        total(number("transaction_discount_amount")).alias("discount"),
    )
    return (
        member_totals.transform(
            enrichment.make_lookup_enricher(responses, costly_sales=True)
        )
        .groupBy("loyalty_member_current_tier", "loyalty_member_status")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("member_key").alias("members"),
            total("revenue").alias("revenue"),
            total("discount").alias("discount"),
            safe_divide(F.sum("revenue"), F.sum("priced")).alias("average_basket"),
        )
    )


def find_unmatched_members(sales_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the member keys in sales that have no response row and so earn no rewards.

    ``probable_member`` is the known key that differs only in case and padding, if there is
    exactly one. Enrichment itself only uses exact matches.
    """
    normalised_key = upper(trim("member_key")).alias("spelling")
    candidates = responses.groupBy(normalised_key).agg(
        when(count("*") == 1, F.min("member_key")).alias("probable_member")
    )
    return (
        sales_df.filter(col("member_key").isNotNull())
        .groupBy("member_key")
        .agg(
            count("*").alias("transactions"),
            total(number("tender_total")).alias("spend"),
        )
        .join(responses, "member_key", "anti")
        .select("*", normalised_key)
        .join(candidates, "spelling", "left")
        .drop("spelling")
    )


def make_stub_service_enricher(responses: DataFrame) -> enrichment.Enricher:
    """Return an enricher backed by a stub loyalty service that simulates a partial outage.

    The stub runs inside each task and returns the member's entry in ``responses``, which is joined
    onto the request. It fails for one in sixteen members, selected by a hash of the member key.
    """
    stored_responses = responses.select("member_key", col("response").alias("on_file"))

    def respond(request: Mapping[str, str | None]) -> str | None:
        if (
            request["member_key"]
            and md5(request["member_key"].encode()).digest()[0] < 16
        ):
            raise ConnectionError("this member's shard of the service is down")
        return request["on_file"]

    fields = (*REQUEST_FIELDS, "on_file")
    enrich = enrichment.make_service_enricher(
        lambda: respond, first_wait_seconds=0, fields=fields
    )
    return lambda df: enrich(
        lookup(df, stored_responses, ["member_key"], costly_rows=True)
    ).drop("on_file")


def _enrich_feed_sales(
    spark: SparkSession,
    data_dir: str,
    enrich: enrichment.Enricher,
    *status_columns: str,
) -> DataFrame:
    event_time = enrichment.loyalty_event_time(
        times.processing_time(times.REPLAY_CLOCK)
    )
    requests = sales(read_sales_feed(spark, data_dir)).select(*REQUEST_FIELDS)
    return enrich(requests).select(
        "message_id",
        "barcode",
        "tender_total",
        "member_key",
        *status_columns,
        *LOYALTY_FIELDS,
        event_time.alias("loyalty_event_time"),
    )


def parse_loyalty_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored response into loyalty fields and count how many are populated."""
    parsed = enrichment.parse_responses(
        read_table(spark, data_dir, "loyalty_responses")
    )
    return parsed.select("member_key", *LOYALTY_FIELDS, "fields_filled", "loyalty_json")


def enrich_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the placeholder loyalty response."""
    return _enrich_feed_sales(spark, data_dir, enrichment.constant_response())


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its member's stored loyalty response, or empty fields if unmatched."""
    responses = read_table(spark, data_dir, "loyalty_responses")
    enrich = enrichment.make_lookup_enricher(responses, costly_sales=True)
    return _enrich_feed_sales(spark, data_dir, enrich, "matched")


def loyalty_service_enrichment(
    spark: SparkSession, data_dir: str, service: enrichment.LoyaltyService | None = None
) -> DataFrame:
    """Enrich each sale with the loyalty service's response, or the error if the call fails.

    Uses ``make_stub_service_enricher`` if no ``service`` is provided.
    """
    if service is None:
        enrich = make_stub_service_enricher(
            read_table(spark, data_dir, "loyalty_responses")
        )
    else:
        enrich = enrichment.make_service_enricher(lambda: service)
    return _enrich_feed_sales(spark, data_dir, enrich, "service_error")


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its loyalty membership details as of its publish time."""
    return join_membership_as_of(
        sales(read_sales_feed(spark, data_dir)),
        read_table(spark, data_dir, "loyalty_responses"),
        read_table(spark, data_dir, "loyalty_updates"),
    )


def loyalty_response_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into a copy of the response table in two out-of-order batches."""
    table = ResponseTable(spark, new_work_folder(spark, "responses"))
    table.merge(read_table(spark, data_dir, "loyalty_responses"))
    updates = read_table(spark, data_dir, "loyalty_updates")
    in_first_batch = xxhash64("update_id") < 0
    table.merge(updates.filter(in_first_batch))
    table.merge(updates.filter(~in_first_batch))
    return table.read()


def spend_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's revenue and discounts by loyalty tier and status."""
    responses = read_table(spark, data_dir, "loyalty_responses")
    return aggregate_tier_spend(sales(read_sales_feed(spark, data_dir)), responses)


def unmatched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's unmatched member keys, with the probable match for mistyped keys."""
    responses = read_table(spark, data_dir, "loyalty_responses")
    return find_unmatched_members(sales(read_sales_feed(spark, data_dir)), responses)
