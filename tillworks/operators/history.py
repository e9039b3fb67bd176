"""Shaping parsed messages into the rows of event history, tier history and dead letters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillworks.functions import envelope, poslog
from tillworks.functions.values import null_to_empty
from tillworks.operators.enrichment import Enricher, loyalty_event_time
from tillworks.operators.parsing import is_valid, parse_messages
from tillworks.schemas import (
    EVENT_HISTORY_SCHEMA,
    LOYALTY_FIELDS,
    REQUEST_FIELDS,
    SALE_FIELDS,
    TIER_FIELDS,
)


def route(
    messages: DataFrame,
    receipt_index: int = poslog.DEFAULT_RECEIPT_INDEX,
    kept_if_rejected: Sequence[str] = ("attributes", "payload"),
) -> DataFrame:
    """Each delivery, cut down to what its outcome needs. Works on batches and streams.

    A valid message keeps its fields and sale lines. Only a rejected one keeps its attributes and
    payload, so most of the input's bytes end here, before anything is shuffled.
    """
    lines = when(is_valid(), poslog.sale_lines())
    extras = {"line_items": lines, "elements": poslog.count_line_elements()}
    return parse_messages(messages, receipt_index, **extras).select(
        "dedup_key",
        "publish_time",
        null_to_empty("ordering_key").alias("store_key"),
        "reject_reason",
        *REQUEST_FIELDS,
        *extras,
        *(when(~is_valid(), col(name)).alias(name) for name in kept_if_rejected),
    )


def build_working_records(parsed: DataFrame) -> DataFrame:
    """Add the decoded document and the still empty loyalty fields to parsed messages."""
    unfilled = (
        *LOYALTY_FIELDS,
        "total_point_balance",
        "loyalty_event_time",
        "loyalty_json",
    )
    return parsed.withColumns(
        {"poslog_json": envelope.decode("payload"), **dict.fromkeys(unfilled, lit(""))}
    )


def event_rows(routed: DataFrame) -> DataFrame:
    """An event-history row for each valid message; ``routed`` carries ``processedtime``."""
    return routed.filter(is_valid()).select(*EVENT_HISTORY_SCHEMA.names)


def answered_sales(routed: DataFrame, enrich: Enricher) -> DataFrame:
    """Each valid message's request and load time, with its loyalty data."""
    return enrich(
        routed.filter(is_valid()).select(*REQUEST_FIELDS, "store_key", "processedtime")
    )


def tier_rows(answered: DataFrame) -> DataFrame:
    """A tier-history row for each of ``answered_sales``, whether or not the tier changed."""
    event_time = loyalty_event_time(col("processedtime"))
    return answered.select(*TIER_FIELDS, event_time.alias("loyalty_event_time"))


def build_metric_rows(routed: DataFrame, answered: DataFrame) -> DataFrame:
    """Per store, the ``total`` of each outcome, of kept and skipped lines, and of poor answers."""
    one = lit(1)
    kept = when(is_valid(), size("line_items"))
    outcome = coalesce("reject_reason", lit("loaded"))
    lines = lit("lines_kept"), kept, lit("lines_skipped"), col("elements") - kept
    error = col("service_error") if "service_error" in answered.columns else lit(None)
    incomplete = col("fields_filled") < len(LOYALTY_FIELDS)
    trouble = when(error.isNotNull(), "call_failed").when(
        incomplete, "answer_incomplete"
    )
    group = "store_key", "processedtime"
    return (
        routed.select(
            *group, explode(create_map(outcome, one, *lines)).alias("metric", "n")
        )
        .union(answered.select(*group, trouble, one))
        .filter(col("metric").isNotNull() & (col("n") > 0))
        .groupBy(*group, "metric")
        .agg(F.sum("n").alias("total"))
    )


def dead_letter_rows(routed: DataFrame) -> DataFrame:
    """A dead letter for each rejected message: its attributes, its text and its exact bytes."""
    return routed.filter(~is_valid()).select(
        envelope.attribute_pairs("attributes").alias("attributes"),
        envelope.decode("payload").alias("payloadstring"),
        col("payload").alias("payloadbytes"),
    )


def dead_letter_attributes() -> Column:
    """A dead letter's attribute pairs as a map again, without the pairs that lack a value."""
    return envelope.attribute_map(
        F.filter("attributes", lambda pair: pair["value"].isNotNull())
    )


def summarise_events(events: DataFrame, *extras: Column | str) -> DataFrame:
    """Event rows with a count in place of their nested lines."""
    # Counting one field of the lines spares reading the other five.
    line_count = array_size("line_items.quantity").alias("line_count")
    return events.select(*SALE_FIELDS, "processedtime", line_count, *extras)


def explode_event_lines(events: DataFrame) -> DataFrame:
    """Event rows flattened to one per sale line. An event without lines keeps one row."""
    lines = posexplode_outer("line_items").alias("line_pos", "line")
    header = (*SALE_FIELDS, "processedtime")
    return events.select(*header, lines).select(*header, "line_pos", "line.*")
