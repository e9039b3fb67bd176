"""Enrichment of sales with loyalty data.

An enricher takes sales and returns the same rows with the loyalty fields and ``fields_filled``.
It never adds or drops rows: a sale without a usable response gets empty fields.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pandas_udf,
    struct,
    when,
)

from tillworks.functions.json_values import read_json, string_struct_type
from tillworks.operators.joins import fits_broadcast, lookup, salted_join
from tillworks.schemas import LOYALTY_FIELDS, REQUEST_FIELDS
from tillworks.session import materialize, materialize_as_parquet

Enricher = Callable[[DataFrame], DataFrame]
LoyaltyService = Callable[[Mapping[str, str | None]], str | None]

# Default response for every sale until a real loyalty data source is configured.
PLACEHOLDER_RESPONSE = json.dumps(
    {
        "Loyalty": {
            "party_id": "34",
            "loyalty_acct_id": "7373",
            "gender": "Female",
            "loyalty_member_status": "Active",
            "loyalty_member_current_tier": "Platinum",
            "loyalty_member_previous_tier": "Gold",
            "loyalty_event_type": "Order_Placed",
        }
    }
)


def parse_responses(rows: DataFrame) -> DataFrame:
    """Replace the JSON column ``response`` with the loyalty fields parsed from it.

    Fields are populated in order, stopping at the first missing one, so a response without a gender
    yields no tiers either. ``fields_filled`` counts the populated fields, and ``loyalty_json``
    keeps the raw response if at least one was populated.
    """
    for step in _parsing_steps():
        rows = rows.withColumns(step)
    return rows.drop("_parsed", "response")


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    loyalty = col("_parsed.Loyalty")
    num_filled = col("fields_filled")
    missing_indices = (
        when(loyalty[name].isNull(), i) for i, name in enumerate(LOYALTY_FIELDS)
    )
    values = {
        name: when(num_filled > i, loyalty[name]).otherwise("")
        for i, name in enumerate(LOYALTY_FIELDS)
    }
    return [
        {
            "_parsed": read_json(
                col("response"), "Loyalty", string_struct_type(*LOYALTY_FIELDS)
            )
        },
        {"fields_filled": coalesce(*missing_indices, lit(len(LOYALTY_FIELDS)))},
        values | {"loyalty_json": when(num_filled > 0, col("response")).otherwise("")},
    ]


def loyalty_event_time(load_time: Column) -> Column:
    """Return ``load_time`` if the sale's response was complete, otherwise null."""
    return when(col("fields_filled") == len(LOYALTY_FIELDS), load_time)


def constant_response(response: str = PLACEHOLDER_RESPONSE) -> Enricher:
    """Build an enricher with a fixed response, which Spark parses once at planning time."""
    return lambda sales: parse_responses(sales.withColumn("response", lit(response)))


def make_lookup_enricher(responses: DataFrame, costly_sales: bool = False) -> Enricher:
    """Build an enricher that left-joins ``responses`` on ``member_key``, adding a ``matched`` flag.

    ``responses`` is validated, parsed and sized once up front, then reused for every batch. A small
    table is broadcast. A large one is semi-joined to the members of a small batch, and is shuffled
    only when the batch is also large.

    Raises ``ValueError`` if ``responses`` has duplicate members, as the join would duplicate sales.
    Set ``costly_sales`` when sales come directly from parsing rather than from storage.
    """
    defaults = dict.fromkeys(LOYALTY_FIELDS, "") | {
        "fields_filled": 0,
        "matched": False,
    }
    lookup_df = parse_responses(responses.select("member_key", "response"))
    lookup_df = materialize_as_parquet(
        lookup_df.withColumn("matched", lit(True)).select("member_key", *defaults)
    )
    duplicate = lookup_df.groupBy("member_key").count().where(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"member {duplicate.member_key!r} has {duplicate['count']} responses"
        )
    can_broadcast = fits_broadcast(lookup_df)

    def join_responses(sales: DataFrame) -> DataFrame:
        if can_broadcast:
            return sales.join(broadcast(lookup_df), "member_key", "left")
        sales = materialize(sales) if costly_sales else sales
        member_keys = sales.select("member_key").distinct()
        if not fits_broadcast(member_keys):
            return salted_join(sales, lookup_df, ["member_key"])
        pruned_df = materialize(
            lookup_df.join(broadcast(member_keys), "member_key", "semi")
        )
        return lookup(sales, pruned_df, ["member_key"])

    return lambda sales: join_responses(sales.drop(*defaults)).fillna(defaults)


def make_service_enricher(
    connect: Callable[[], LoyaltyService],
    attempts: int = 3,
    first_wait_seconds: float = 0.2,
    calls_per_task: int = 16,
    outage_after: float = math.inf,
    fields: Sequence[str] = REQUEST_FIELDS,
) -> Enricher:
    """Build an enricher that calls a loyalty service per sale, with failures in ``service_error``.

    ``connect`` runs once per task and returns a thread-safe client that maps a sale's ``fields`` to
    the response text and should enforce its own timeout. Each task keeps ``calls_per_task`` calls
    in flight. An ``OSError``, such as a timeout or lost connection, is retried with exponential
    backoff; other errors are not retried. Spark may rerun a task, so a service with side effects
    should treat ``message_id`` as an idempotency key.

    Each call is tried up to ``attempts`` times. If ``outage_after`` is set, a task suspends retries
    after that many consecutive errors, until a call succeeds again.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")

    @pandas_udf("response string, service_error string")
    def call_service(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_errors = 0

        def call_with_retry(func: Callable, *args: object) -> tuple[object, str | None]:
            nonlocal consecutive_errors
            for attempt in range(attempts):
                try:
                    result = func(*args)
                except OSError as error:
                    consecutive_errors += 1
                    if attempt == attempts - 1 or consecutive_errors >= outage_after:
                        return None, type(error).__name__
                    time.sleep(first_wait_seconds * 2**attempt)
                except Exception as error:
                    return None, type(error).__name__
                else:
                    consecutive_errors = 0
                    return result, None

        client, connect_error = call_with_retry(connect)

        def fetch_response(request: dict) -> tuple[object, str | None]:
            text, error = (
                (None, connect_error)
                if connect_error
                else call_with_retry(client, request)
            )
            return (
                (text, error) if isinstance(text, str | None) else (None, "TypeError")
            )

        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                results = pool.map(fetch_response, batch.to_dict("records"))
                yield pd.DataFrame(results, columns=["response", "service_error"])

    def enrich(sales: DataFrame) -> DataFrame:
        result_df = sales.withColumn(
            "_call", call_service.asNondeterministic()(struct(*fields))
        )
        return parse_responses(result_df.select(*sales.columns, "_call.*"))

    return enrich
