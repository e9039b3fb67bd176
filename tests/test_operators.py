"""Compare skew-resistant operators with brute force when a hot key has at least a third of the rows."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.samples import at, make_df, make_message
from tests.support import LARGE_INPUT_CONF, ROWS_PER_TASK, collect_sorted_rows, settings
from tillworks.operators.components import connected_components, find_local_components
from tillworks.operators.dedup import deduplicate_hot_keys
from tillworks.operators.horizon import mark_duplicates_within_horizon
from tillworks.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tillworks.operators.joins import fits_broadcast, salted_join
from tillworks.operators.json_paths import profile_json_paths
from tillworks.operators.ordered import Timeline, join_as_of, find_missing_ranges
from tillworks.operators.quantiles import exact_quantiles


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def dice():
    return random.Random(7)


def skewed_key(rng):
    return rng.choice(
        ["hot", "hot", None, *(f"k{rng.randrange(20)}" for _ in range(2))]
    )


@pytest.mark.parametrize("largest_slice", [1000, 1], ids=["by minute", "by range"])
def test_timeline_matches_sequential_scan_per_key(spark, dice, largest_slice):
    rows = [
        (
            row_id,
            skewed_key(dice),
            at(dice.randrange(0, 3000, 20)),
            dice.choice([None, None, 1, 5]),
        )
        for row_id in range(400)
    ]
    df = spark.createDataFrame(rows, "id int, key string, time timestamp, value int")
    with settings(spark, {ROWS_PER_TASK: largest_slice}):
        timeline, df = Timeline.by_time(["key"], "time", "id").balanced(df)
    df = timeline.with_previous(df, "previous", "value")
    df = timeline.with_running_total(df, "total", "value")
    df = timeline.with_last_known(df, "known", "value")

    expected = []
    for key in {row[1] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[1] == key), key=lambda row: (row[2], row[0])
        )
        ids, values = [row[0] for row in key_rows], [row[3] for row in key_rows]
        totals = accumulate(value or 0 for value in values)
        forward_filled = accumulate(
            values, lambda last, value: last if value is None else value
        )
        expected += zip(ids, [None, *values[:-1]], totals, forward_filled, strict=True)
    assert collect_sorted_rows(df, "id", "previous", "total", "known") == sorted(
        expected
    )


def test_rows_with_same_timestamp_are_distributed_across_slices(spark):
    df = spark.range(8000, numPartitions=16).withColumns(
        {"key": lit(1), "time": lit(at(0))}
    )
    with settings(spark, {ROWS_PER_TASK: 2000}):
        timeline, df = Timeline.by_time(["key"], "time").balanced(df)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(df.groupBy(timeline.slice_of).count())
        )
        <= 2000
    )
    numbered = timeline.with_running_total(df, "number", lit(1))
    assert collect_sorted_rows(numbered, "number") == [
        (number,) for number in range(1, 8001)
    ]


def test_runs_are_numbered_across_slices(spark, dice):
    rows = [(n, dice.choice("aab"), at(n * 7), dice.choice("xxy")) for n in range(300)]
    rows += [(n, "sparse", at(n * 99), dice.choice("xy")) for n in range(300, 320)]
    result = Timeline.by_time(["key"], "time").with_run_number(
        spark.createDataFrame(rows, ["id", "key", "time", "value"]),
        "run",
        "previous",
        "value",
    )
    expected = []
    for key in ("a", "b", "sparse"):
        runs = groupby((row for row in rows if row[1] == key), itemgetter(3))
        expected += [
            (row[0], number) for number, (_, run) in enumerate(runs, 1) for row in run
        ]
    assert collect_sorted_rows(result, "id", "run") == sorted(expected)


def test_as_of_join_selects_latest_version_at_or_before_timestamp(spark, dice):
    def make_random_rows(count):
        return [
            (n, dice.choice("aab"), at(dice.randrange(0, 9000, 100)))
            for n in range(count)
        ]

    rows = make_random_rows(200)
    versions = make_random_rows(40)
    joined = join_as_of(
        spark.createDataFrame(rows, "id int, key string, time timestamp"),
        spark.createDataFrame(
            versions, "rank int, key string, time timestamp"
        ).withColumn("value", col("rank")),
        ["key"],
        "time",
        "value",
        ["rank"],
    )
    expected = [
        (
            n,
            max(
                ((t, v) for v, k, t in versions if k == key and t <= time),
                default=[None] * 2,
            )[1],
        )
        for n, key, time in rows
    ]
    assert collect_sorted_rows(joined, "id", "value") == expected


def test_finds_missing_ranges_across_slices_with_64_bit_values(spark):
    numbers = [-3, 0, 1, 1, 65_535, 65_536, 65_538, 5_000_000_000, 2**63 - 1]
    df = spark.createDataFrame(
        [("a", n) for n in numbers] + [("b", 7)], "key string, n long"
    )
    actual = collect_sorted_rows(
        find_missing_ranges(df, ["key"], "n").drop("before", "after")
    )
    assert actual == [
        ("a", a + 1, b - 1, b - a - 1) for a, b in pairwise(numbers) if b - a > 1
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, dice, how):
    skewed_df = spark.createDataFrame(
        [(skewed_key(dice), 1) for _ in range(300)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), (None, 3)], "key string, value int"
    )
    with settings(spark, {ROWS_PER_TASK: 10}):
        salted = salted_join(skewed_df, lookup_df, ["key"], how)
    assert salted.columns == skewed_df.join(lookup_df, "key", how).columns
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(6000, numPartitions=60).select(key)
    with settings(spark, {ROWS_PER_TASK: 50}):
        joined = salted_join(skewed_df.toDF("id"), spark.range(-1, 6000), ["id"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_broadcast_depends_on_measured_size(spark):
    df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    for threshold, expected in [
        ("1MB", True),
        ("50k", False),
        ("200000", True),
        ("-1", False),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(df) is expected


def test_exact_quantiles_match_nearest_rank_values(spark, dice):
    groups = {
        "dense": [10**9 + dice.randrange(50) for _ in range(500)],
        "wide": [dice.choice([-1, 0, 1]) * dice.randrange(2**62) for _ in range(101)],
        "twenty": list(range(20)),
        "single": [-4],
    }
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = exact_quantiles(
        spark.createDataFrame(rows, ["key", "n"]), ["key"], "n", percentiles
    )
    assert collect_sorted_rows(result) == sorted(
        (
            key,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    )


def test_connected_components_on_chain_star_and_sparse_graphs(spark, dice):
    edges = list(pairwise(f"chain{n:04}" for n in range(400)))
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [(f"n{dice.randrange(200)}", f"n{dice.randrange(200)}") for _ in range(90)]
    edges += [("alone", "alone")] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_label = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )


def test_local_component_labels_are_independent_of_edge_order_on_retry(spark, dice):
    edges = [(f"n{dice.randrange(99)}", f"n{dice.randrange(99)}") for _ in range(40)]
    first, rerun = (
        collect_sorted_rows(
            find_local_components(
                spark.createDataFrame(rows, ["a", "b"]).coalesce(1), seed=0
            )
        )
        for rows in (edges, edges[::-1])
    )
    assert first == rerun


def test_frequent_itemsets_match_brute_force_counts(spark, dice):
    baskets = [dice.choices("aaabbcdefghij", k=dice.randrange(7)) for _ in range(150)]
    baskets += [list("mnopqrstuvwxyz")] * 5 + [[None]]
    counts = defaultdict(int)
    for basket in baskets:
        for size in (1, 2, 3, 4):
            for itemset in combinations(sorted(set(basket) - {None}), size):
                counts[itemset] += 1
    weighted = build_weighted_baskets(
        spark.createDataFrame(zip(baskets), "items array<string>")
    )
    actual = [
        row
        for level in find_frequent_itemsets(weighted, 5, 4)
        for row in collect_sorted_rows(level)
    ]
    assert sorted(actual) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 5
    )


def test_deduplicates_hot_keys_and_leaves_other_keys_unchanged(spark, tmp_path):
    normal_rows = [make_message("a", id="calm"), make_message("b", id="calm")]
    hot_key_rows = [
        make_message(f"{n}", second=n % 3, id="storm") for n in range(2, 12)
    ] + [make_message("x")] * 3
    make_df(spark, (normal_rows + hot_key_rows) * 2).repartition(3).write.parquet(
        str(tmp_path / "feed")
    )
    with settings(spark, {ROWS_PER_TASK: 5}):
        deduplicated = deduplicate_hot_keys(spark.read.parquet(str(tmp_path / "feed")))
    assert sorted(row.message_id for row in deduplicated.collect()) == [
        "3",
        "a",
        "a",
        "b",
        "b",
        "x",
    ]


@pytest.mark.parametrize("longest_walk", [1000, 6], ids=["walked", "chased"])
def test_horizon_dedup_matches_sequential_filter(spark, dice, longest_walk):
    seconds_by_key = {
        "storm": [dice.randrange(0, 9000, 50) for _ in range(200)],
        "burst": [0] * 10,
        "edge": [0, 600, 600.000001, 1200.000001, 1200.000002, 1200.000002, 5000],
        "calm": [0, 400, 800],
    }
    rows = [
        make_message(f"{key}-{n}", b"", second, id=key)
        for key in seconds_by_key
        for n, second in enumerate(seconds_by_key[key])
    ]
    expected, state = [], {}
    for message_id, time, _, attributes, _ in sorted(
        rows, key=lambda row: (row[1], row[0])
    ):
        key = f"id:{attributes['id']}"
        retained_time, retained_id, pass_number = state.get(key, (None, None, 0))
        if retained_id is None or (time - retained_time).total_seconds() > 600:
            state[key] = retained_time, retained_id, pass_number = (
                time,
                message_id,
                pass_number + 1,
            )
        expected.append(
            (message_id, key, retained_id == message_id, retained_id, pass_number)
        )
    with settings(spark, {ROWS_PER_TASK: longest_walk}):
        result = mark_duplicates_within_horizon(make_df(spark, rows + rows[::3]), 600)
    assert collect_sorted_rows(result) == sorted(expected)


def test_horizon_dedup_scans_many_non_duplicates_of_one_key_in_linear_time(spark):
    messages = spark.range(240_000).select(
        col("id").cast("string").alias("message_id"),
        timestamp_seconds(col("id") * 601).alias("publish_time"),
        create_map(lit("id"), lit("one")).alias("attributes"),
    )
    with settings(spark, {ROWS_PER_TASK: 250_000}):
        result = mark_duplicates_within_horizon(messages)
        assert (
            result.filter("passed AND pass_number = int(message_id) + 1").count()
            == 240_000
        )


def test_json_profiler_reports_excessive_nesting(spark):
    rows = [(str(depth), at(0), "[" * depth + "]" * depth) for depth in (2, 200_000)]
    documents = spark.createDataFrame(
        rows * 2, "id string, seen timestamp, text string"
    )
    actual = collect_sorted_rows(
        profile_json_paths(documents), "json_path", "json_type", "documents"
    )
    assert actual == [("$", "array", 1), ("$", "too_deep", 1), ("$[]", "array", 1)]
