"""Erasure of members removed by the loyalty service from all tables that reference them."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from tillworks.functions.envelope import sha256
from tillworks.operators.dedup import first_per_key
from tillworks.operators.enrichment import parse_responses
from tillworks.operators.joins import lookup
from tillworks.session import materialize, run_concurrently, new_work_folder
from tillworks.sources.dataset import TABLE_SCHEMAS, read_table
from tillworks.sources.tables import Table


class MemberTables(NamedTuple):
    """The tables that contain member data."""

    response: Table
    update: Table
    tier: Table
    dead: Table


def erase_removed_members(tables: MemberTables) -> list[str]:
    """Delete responses, tier rows and dead letters for members whose latest update is a tombstone.

    Tier rows are matched on every party ID found in any of the member's responses. Tombstones are
    retained. Responses are deleted last so that the next run can complete a partial failure.

    Only loads with matching rows are rewritten. The old copy of a load is deleted only if this run
    wrote it. The library deletes no other files, so the folders of these tables' remaining retired
    loads are returned, and the caller must delete them to complete the erasure.
    """
    updates = tables.update.read()
    latest = first_per_key(
        updates, ["member_key"], [desc("response_time"), desc("update_id")]
    )
    members = materialize(latest.filter(col("response").isNull()).select("member_key"))
    responses = updates.select("member_key", "response").unionByName(
        tables.response.read()
    )
    parties = parse_responses(
        lookup(responses, members, ["member_key"], "semi")
    ).select("party_id")
    parties = materialize(parties.filter(col("party_id") != "").distinct())

    # A dead letter can reference several members, so join on its full array of member keys.
    member_keys = F.filter("attributes", lambda pair: pair["key"] == "member")["value"]
    key_arrays = tables.dead.read().select(member_keys.alias("named")).distinct()
    key_arrays = key_arrays.withColumn("member_key", explode("named"))
    key_arrays = lookup(key_arrays, members, ["member_key"], "semi")
    non_tombstone_key = when(col("response").isNotNull(), col("member_key"))

    _delete_by_key(tables.tier, col("party_id"), parties)
    _delete_by_key(
        tables.dead, member_keys, materialize(key_arrays.select("named").distinct())
    )
    _delete_by_key(tables.response, col("member_key"), members)
    _delete_by_key(tables.update, non_tombstone_key, members)
    return [folder for table in tables for folder in table.retired_loads()]


def _delete_by_key(table: Table, key: Column, keys_to_delete: DataFrame) -> None:
    """Rewrite affected loads without rows whose ``key`` is in single-column ``keys_to_delete``."""

    def join_on_key(df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df.withColumn("_key", key), keys_to_delete.toDF("_key"), ["_key"], how
        )

    if affected_loads := table.loads_with(partial(join_on_key, how="semi")):
        table.rewrite(partial(join_on_key, how="anti"), affected_loads, keep_old=False)


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase removed members from copies of four tables and count the remaining rows per key."""
    folder = new_work_folder(spark, "erasure")
    names = (
        "loyalty_responses",
        "loyalty_updates",
        "tier_archive",
        "deadletter_archive",
    )
    scratch_tables = (
        Table(spark, f"{folder}/{name}", TABLE_SCHEMAS[name]) for name in names
    )
    tables = MemberTables(*scratch_tables)
    writes = (
        partial(table.append, read_table(spark, data_dir, table.name))
        for table in tables
    )
    run_concurrently(spark, *writes)
    erase_removed_members(tables)
    keys = col("member_key"), col("member_key"), col("party_id"), sha256("payloadbytes")
    remaining_dfs = (
        table.read().select(lit(table_name).alias("table_name"), key.alias("row_key"))
        for table_name, table, key in zip(tables._fields, tables, keys, strict=True)
    )
    grouped = reduce(DataFrame.union, remaining_dfs).groupBy("table_name", "row_key")
    return grouped.agg(count("*").alias("row_count"))
