"""Full-table queries for each corpus operator, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``
as ``<name>.parquet``. Large outputs are reported as digests, so that runs are cheap to compare.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.chat import format_conversations, parse_chatml, unescape
from tillworks.llm.credentials import KINDS, STRONG_KINDS, credential_findings
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality import QualityModel, train_quality_model
from tillworks.llm.sharding import shard_depth, write_shards
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.substrings import remove_repeated_spans
from tillworks.llm.text import split_text_batches, sanitize_text
from tillworks.llm.toxicity import train_toxicity_model
from tillworks.session import apply_defaults, new_work_folder
from tillworks.sources.dataset import table_path

SHARD_BYTES = 16 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MIN_REPEAT_WORDS = 35
QUERY_EVERY, NEIGHBOURS = 20, 20
# Per label: (number of folds, held-out fold, score threshold for a positive prediction).
_EVALUATION_CONFIG = {"toxic": (4, 2, 0.3), "quality": (3, 1, 0.5)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cap the Arrow batch size, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, and larger batches bring no speedup.
    """
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read back each document's shard and size in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(docs, new_work_folder(spark, "shards"), SHARD_BYTES).select(
        "doc_id",
        "shard",
        substr(F.bin("shard"), lit(2)).alias("hash_prefix"),
        shard_depth(col("shard")).alias("depth"),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))
    return _predict(docs, model.score(), "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict(docs, quality_model(spark, data_dir).score(), "quality")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_model(docs, _training_labels(spark, data_dir, "quality"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus a list of all findings.

    A strong finding's span covers the full match, so an assignment starts at the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = when(kind.isin(*STRONG_KINDS), finding["match_start"]).otherwise(
            finding["start"]
        )
        label = concat_ws(":", kind, start, finding["end"])
        return struct(
            start, array_position(lit(list(KINDS)), kind), label.alias("label")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, to_span))["label"], ",")

    return docs.select("doc_id", credential_findings().alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        size(array_distinct("found.credential")).cast("long").alias("n_credentials"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "tokens"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with their tokens and a checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)
    source_cols = (
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*source_cols, "sequence_id", "offset", "cost", "tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and digest the matching items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as ChatML, parse the output, and digest its turns and loss text.

    SHA-256 is sequential, so a single task hashes each conversation, one example at a time.
    """
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, rewrites_history boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        examples = chain.from_iterable(
            batch.to_pylist() for batch in split_text_batches(batches)
        )
        digests = (
            (key, *_digest(group))
            for key, group in groupby(examples, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        format_conversations(conversations)
        .drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "part")
        .mapInArrow(digest_conversations, schema)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduped = remove_repeated_spans(docs, MIN_REPEAT_WORDS, joiner=" ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(query_vectors, vectors, NEIGHBOURS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold, _ = _EVALUATION_CONFIG[label]
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def _training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def _predict(docs: DataFrame, score: Column, label: str) -> DataFrame:
    *_, threshold = _EVALUATION_CONFIG[label]
    scored = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _digest(examples: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    rewrites_history = False
    for example in examples:
        text = example["text"]
        for message in parse_chatml(text):
            turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
            n_turns += 1
        for span in example["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(text)
        rewrites_history |= example["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        rewrites_history,
    )
