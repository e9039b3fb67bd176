import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, octet_length
from xxhash import xxh64_intdigest

from tests.llm.corpus import sort_rows, documents, edge_case_documents
from tests.support import LARGE_INPUT_CONF, settings
from tillworks.llm.sharding import plan_shards, read_directory, write_shards


def size(text):
    return len((text or "").encode())


def spark_hash(value):
    """Hash the value as a string with xxHash64. As in Spark, null hashes to the seed."""
    return 42 if value is None else xxh64_intdigest(str(value).encode(), 42)


def with_hash_bits(rows, max_bytes):
    """Append each row's hash bits, salting skewed IDs. Each value's hash seeds the next one."""
    occurrences = Counter()
    for doc_id, text in rows:
        digest = spark_hash(doc_id)
        sizes = [
            size(other_text) for other_id, other_text in rows if other_id == doc_id
        ]
        if len(sizes) > 1 and sum(sizes) > max_bytes:
            occurrences[doc_id, text] += 1
            salt = xxh64_intdigest(
                occurrences[doc_id, text].to_bytes(8, "little"), spark_hash(text)
            )
            digest = xxh64_intdigest(salt.to_bytes(8, "little"), digest)
        yield doc_id, text, format(digest, "064b")


def reference_shard_assignments(rows, max_bytes):
    """Return each row with its expected shard by recursively splitting on the hash prefix."""

    def split(rows, prefix):
        rows = [row for row in rows if row[2].startswith(prefix)]
        if sum(size(text) for _, text, _ in rows) <= max_bytes or len(rows) == 1:
            return [(doc_id, text, int(f"1{prefix}", 2)) for doc_id, text, _ in rows]
        return [row for bit in "01" for row in split(rows, prefix + bit)]

    return split(with_hash_bits(rows, max_bytes), "")


def make_variable_size_rows(count):
    rng = random.Random(3)
    return [(i, "é" * rng.choice([5, 20, 80, 400])) for i in range(count)]


def assign_shards(spark, rows, max_bytes):
    docs = documents(spark, rows)
    return plan_shards(docs, max_bytes).assign(docs).select("doc_id", "text", "shard")


@pytest.mark.parametrize(
    "limit, conditions", [(1000, {}), (5000, LARGE_INPUT_CONF), (10**9, {})]
)
def test_only_oversized_shards_split(spark, limit, conditions):
    rows = make_variable_size_rows(300) + [
        (None, "a" * 600),
        (None, "b" * 600),
        (7, None),
        (8, "c" * 3000),
    ]
    with settings(spark, conditions):
        assert sort_rows(assign_shards(spark, rows, limit)) == sort_rows(
            reference_shard_assignments(rows, limit)
        )


def test_adding_data_reassigns_only_rows_in_oversized_shards(spark):
    before = {
        row.doc_id: row.shard
        for row in assign_shards(spark, make_variable_size_rows(300), 5000).collect()
    }
    after = assign_shards(spark, make_variable_size_rows(340), 5000).collect()
    reassigned = [
        row for row in after if before.get(row.doc_id, row.shard) != row.shard
    ]
    assert 0 < len(reassigned) < 150
    assert all(bin(row.shard).startswith(bin(before[row.doc_id])) for row in reassigned)
    sizes = sum(
        (Counter({row.shard: len(row.text.encode())}) for row in after), Counter()
    )
    assert max(sizes.values()) <= 5000


def test_shard_files_preserve_all_rows_and_support_lookup_by_id(spark, tmp_path):
    rows = make_variable_size_rows(60) + edge_case_documents()
    output_dir = str(tmp_path / "shards")
    docs = documents(spark, rows)
    written = write_shards(docs, output_dir, 4000)
    assert sort_rows(written.drop("shard")) == sort_rows(docs.drop("shard"))
    files = written.select("shard", input_file_name()).distinct()
    assert files.count() == written.select("shard").distinct().count()
    assignments = read_directory(spark, output_dir).assign(docs.select("doc_id"))
    assert sort_rows(assignments) == sort_rows(written.select("doc_id", "shard"))


def test_shard_size_limit_is_enforced_for_skewed_ids(spark, tmp_path):
    rows = (
        make_variable_size_rows(60)
        + [(None, f"{i:300}") for i in range(60)]
        + [(-1, "x" * 300)] * 60
    )
    docs = documents(spark, rows)
    output_dir = str(tmp_path / "shards")
    written = write_shards(docs, output_dir, 4000).select("doc_id", "text", "shard")
    assert sort_rows(written) == sort_rows(reference_shard_assignments(rows, 4000))
    sizes = written.groupBy("shard").agg(F.sum(octet_length("text")))
    assert max(total for _, total in sizes.collect()) <= 4000
    directory = read_directory(spark, output_dir)
    assert sort_rows(directory.assign(docs.select("doc_id", "text"))) == sort_rows(
        written
    )
    id_only_assignments = directory.assign(docs.select("doc_id").distinct())
    assert sort_rows(id_only_assignments.filter("shard IS NULL")) == [
        (-1, None),
        (None, None),
    ]


def test_empty_table_has_one_empty_shard(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    assert write_shards(documents(spark, []), output_dir, 100).isEmpty()
    assert (
        read_directory(spark, output_dir)
        .assign(documents(spark, [(1, "a")]))
        .first()
        .shard
        == 1
    )
