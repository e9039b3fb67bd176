"""Corpus sharding with extendible hashing (Fagin et al., 1979).

A shard holds the documents whose id hashes start with its bit prefix. A shard is split on the next
bit only if it exceeds the byte limit. A document can therefore be located by id alone, and only
the shards that overflow change as the corpus grows. Skewed ids, whose text does not fit in one
shard, are salted: their rows are distributed by a hash that also includes the text.

A prefix is encoded as an integer with a leading 1 bit: the whole corpus is shard 1, and shard ``s``
splits into ``2s`` and ``2s + 1``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillworks.llm.crowds import find_skewed_ids, salt_skewed_rows
from tillworks.llm.text import sanitize_text
from tillworks.operators.joins import lookup
from tillworks.session import materialize_as_parquet

HASH_BITS = 62
_BITS_PER_PASS = 8
_SLOTS = "_directory/slots"
_SCATTERED = "_directory/scattered"


@dataclass(frozen=True)
class ShardDirectory:
    """Mapping from each ``slot``, a hash prefix of ``index_bits`` bits, to its ``shards``.

    A shallow shard spans several slots. The directory is capped at eight slots per shard, so a few
    deep shards share a slot instead of inflating it. Empty shards are included, so every possible
    id maps to a shard. ``scattered`` lists the skewed ids, whose rows do not fit in one shard.
    """

    slots: DataFrame
    index_bits: int
    scattered: DataFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column of ``docs``. Only ``doc_id`` is required.

        Rows with a skewed id also need ``text``. Without that column their shard is null.
        """
        rows = salt_skewed_rows(docs, self.scattered).withColumn(
            "address", _salted_hash_address()
        )
        rows = rows.withColumn(
            "slot", _hash_prefix(col("address"), lit(self.index_bits))
        )
        matches = F.filter(
            "shards",
            lambda shard: _hash_prefix(col("address"), shard_depth(shard)) == shard,
        )
        is_assignable = col("salt").isNull() | lit("text" in docs.columns)
        assigned_row = col("row").withField(
            "shard", when(is_assignable, get(matches, 0))
        )
        return (
            lookup(rows, self.slots, ["slot"])
            .select(assigned_row.alias("row"))
            .select("row.*")
        )


def plan_shards(docs: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split shards until each holds at most ``max_bytes`` of UTF-8 text.

    Rows with the same id, including null, share a shard if they fit and are salted otherwise. A
    shard exceeds the limit only if a single text does, in which case that text gets its own shard.
    A null text counts as zero bytes, and an empty table yields only shard 1.
    """
    sizes = materialize_as_parquet(docs.select("doc_id", _text_bytes("text")))
    skewed_ids = find_skewed_ids(sizes, max_bytes, col("bytes"))
    if skewed_ids.isEmpty():
        sizes = sizes.select(_hash_address("doc_id").alias("address"), "bytes")
    else:
        salted = salt_skewed_rows(docs.select("doc_id", "text"), skewed_ids)
        sizes = materialize_as_parquet(
            salted.select(
                _salted_hash_address().alias("address"), _text_bytes("row.text")
            )
        )
    oversized = _find_oversized_prefixes(sizes, max_bytes)
    children = oversized.select(explode(array(col("shard") * 2, col("shard") * 2 + 1)))
    root = docs.sparkSession.range(1, 2, numPartitions=1).toDF("shard")
    shards = materialize_as_parquet(
        root.union(children).join(oversized.hint("merge"), "shard", "anti")
    )

    shard = col("shard")
    depth = shard_depth(col("shard"))
    n_shards, global_depth = shards.select(count("*"), F.max(depth)).first()
    index_bits = min(global_depth, n_shards.bit_length() + 2)
    n_slots = call_function("shiftleft", lit(1).cast("long"), index_bits - depth)
    slot_range = sequence(shard * n_slots, (shard + 1) * n_slots - 1)
    shared_slot = array(call_function("shiftright", shard, depth - index_bits))
    slot = explode(when(depth < index_bits, slot_range).otherwise(shared_slot)).alias(
        "slot"
    )
    slots = (
        shards.select(slot, shard)
        .groupBy("slot")
        .agg(collect_list(shard).alias("shards"))
    )
    return ShardDirectory(materialize_as_parquet(slots), index_bits, skewed_ids)


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per non-empty shard under a new ``path``, and read them back.

    Each file is written to ``shard=<number>`` and sorted by hash, which gives a reproducible
    pseudo-random order. The shard directory is stored alongside the files, in ``_directory``.
    """
    directory = plan_shards(docs, max_bytes)
    assigned = directory.assign(docs)
    sorted_docs = assigned.repartition("shard").sortWithinPartitions(
        "shard", _hash_address("doc_id")
    )
    sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    directory.slots.write.parquet(f"{path}/{_SLOTS}")
    directory.scattered.write.parquet(f"{path}/{_SCATTERED}")
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def read_directory(spark: SparkSession, path: str) -> ShardDirectory:
    """Read the shard directory that ``write_shards`` stored under ``path``."""
    slots, skewed_ids = (
        spark.read.parquet(f"{path}/{subdir}") for subdir in (_SLOTS, _SCATTERED)
    )
    return ShardDirectory(slots, slots.first().slot.bit_length() - 1, skewed_ids)


def shard_depth(shard: Column) -> Column:
    """Return the length in bits of a shard's hash prefix."""
    return length(F.bin(shard)) - 1


def _text_bytes(text_col: str) -> Column:
    return octet_length(sanitize_text(text_col)).alias("bytes")


def _hash_address(id_col: str, *salt_cols: str) -> Column:
    """Return the full hash of a document id, prefixed with a leading 1 bit."""
    digest = xxhash64(col(id_col).cast("string"), *salt_cols)
    return shiftrightunsigned(digest, 64 - HASH_BITS) + (1 << HASH_BITS)


def _salted_hash_address() -> Column:
    return _hash_address("row.doc_id", "salt")


def _hash_prefix(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, HASH_BITS - depth)


def _find_oversized_prefixes(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return every ``shard`` that must be split.

    Each pass aggregates sizes several bits deeper and rolls them up to all intermediate levels. The
    first pass goes past the depth needed for a uniform distribution, so it nearly always suffices.
    """
    total_bytes = sizes.select(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min((total_bytes // max_bytes).bit_length() + 3, HASH_BITS)
    aggs = (
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    pending = sizes.select(
        "bytes", col("address").alias("low"), col("address").alias("high")
    )
    oversized = []
    while True:
        pending = pending.withColumn("shard", _hash_prefix(col("low"), lit(max_depth)))
        prefix_sizes = (
            pending.groupBy("shard")
            .agg(*aggs)
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(_hash_prefix(col("low"), col("depth")).alias("shard"))
            .agg(*aggs)
        )
        is_splittable = col("low") < col("high")
        oversized.append(
            materialize_as_parquet(
                prefix_sizes.filter((col("bytes") > max_bytes) & is_splittable)[
                    ["shard"]
                ]
            )
        )
        deepest = oversized[-1].filter(shard_depth(col("shard")) == max_depth)
        if deepest.isEmpty():
            return reduce(DataFrame.union, oversized)
        pending = materialize_as_parquet(lookup(pending, deepest, ["shard"], "semi"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)
