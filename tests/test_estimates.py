"""Tests that compare sketch estimates and samples with exact results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import length, trunc, try_to_date

from tests.samples import event, make_df
from tests.support import collect_sorted_rows
from tillworks import schemas
from tillworks.functions import poslog
from tillworks.operators.parsing import sales
from tillworks.plans import estimates
from tillworks.sources.dataset import read_feed, read_table
from tillworks.streaming.live_tables import approx_heavy_skus

on_edge_case_and_sample_tables = pytest.mark.parametrize(
    "data_dir", ["awkward", "sf0.1"], indirect=True
)


@on_edge_case_and_sample_tables
def test_approx_distinct_members_within_tolerance_at_every_grain(spark, data_dir):
    business_date = try_to_date("businessdaydate", "yyyy-MM-dd")
    sales_df = sales(read_feed(spark, data_dir)).filter(length("businessdaydate") == 10)
    visits_df = sales_df.select(
        "retailstoreid", trunc(business_date, "week").cast("string"), "member_key"
    )
    members = defaultdict(list)
    for store, week, member in (
        visits_df.toDF("store", "week", "member").dropna().collect()
    ):
        members["store_week", store, week].append(member)
        members["store", store, "*"].append(member)
        members["week", "*", week].append(member)
        members["chain", "*", "*"].append(member)

    actual = collect_sorted_rows(estimates.approx_distinct_members(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(group)) for key, group in members.items()
    )
    count_pairs = [(row[4], len(set(members[row[:3]]))) for row in actual]
    assert all(
        abs(estimate - exact) <= max(1, 0.03 * exact) for estimate, exact in count_pairs
    )


@on_edge_case_and_sample_tables
def test_basket_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals = defaultdict(list)
    events_df = read_table(spark, data_dir, "event_archive")
    for store, raw_total in collect_sorted_rows(
        events_df, "retailstoreid", "tender_total"
    ):
        if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]{1,2})?", raw_total):
            totals["store", store].append(Decimal(raw_total))
            totals["chain", "*"].append(Decimal(raw_total))

    actual = collect_sorted_rows(estimates.approx_basket_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in totals.items()
    )
    for grain, store, count, *quantiles in actual:
        sorted_totals = sorted(totals[grain, store])
        tolerance = 0.002 * count + 1
        for probability, value in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(sorted_totals, value) + 1
            max_rank = bisect_right(sorted_totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@on_edge_case_and_sample_tables
def test_approx_heavy_skus_finds_heavy_hitters_within_tolerance(spark, data_dir):
    sales_df = sales(
        read_feed(spark, data_dir), detailed=True, skus=poslog.live_lines("sku")["sku"]
    )
    sku_counts = Counter(
        sku for row in sales_df.select("skus").collect() for sku in row.skus
    )
    del sku_counts[None]
    actual = {row.sku: row for row in approx_heavy_skus(spark, data_dir).collect()}
    assert actual.keys() >= {
        sku for sku, count in sku_counts.items() if count >= 0.005 * sku_counts.total()
    }
    for sku, estimate, total in actual.values():
        assert total == sku_counts.total() and sku_counts[sku] >= 0.004 * total
        assert abs(estimate - sku_counts[sku]) <= total / 1000


@on_edge_case_and_sample_tables
def test_audit_sample_is_uniform_within_each_store(spark, data_dir):
    receipts = defaultdict(list)
    events_df = read_table(spark, data_dir, "event_archive").filter("barcode <> ''")
    for store, barcode in collect_sorted_rows(
        events_df.select("retailstoreid", "barcode").distinct()
    ):
        receipts[store].append(barcode)

    sampled_rows = collect_sorted_rows(estimates.audit_sample(spark, data_dir))
    expected_sizes = {
        store: min(25, len(barcodes)) for store, barcodes in receipts.items()
    }
    assert Counter(row[0] for row in set(sampled_rows)) == expected_sizes
    relative_ranks = []
    for store, barcode, population, size, weight in sampled_rows:
        assert (population, size, weight) == (
            len(receipts[store]),
            expected_sizes[store],
            population / size,
        )
        relative_ranks.append((receipts[store].index(barcode) + 0.5) / population)
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    def draw_sample(rows, seed):
        return collect_sorted_rows(
            estimates.sample_receipts(
                make_df(spark, rows, schemas.EVENT_HISTORY_SCHEMA), 5, seed
            )
        )

    rows = [event(f"{n}") for n in range(60)]
    assert (
        draw_sample(rows, 1)
        == draw_sample(rows[::-1] + rows[:9] * 20 + [event("")], 1)
        != draw_sample(rows, 2)
    )
