"""Test the ML models for holdout accuracy, determinism and data leakage."""

import math
import random
from collections import Counter, defaultdict
import warnings
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.samples import document, event, make_df, make_message, sale_line, tier_row
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows, settings
from tillworks import schemas
from tillworks.models import (
    anomalies,
    elasticity,
    forecast,
    lapse,
    recommendations,
    segments,
)
from tillworks.sources.dataset import read_feed, read_table

PROFILE_SCHEMA = (
    "member_key string, transactions long, average_basket double, average_lines double"
)

on_sample_tables = pytest.mark.parametrize(
    "data_dir", ["sf0.01", "sf0.1"], indirect=True
)


@on_sample_tables
def test_segments_are_compact_and_deterministic(spark, data_dir):
    rows = collect_sorted_rows(segments.member_segments(spark, data_dir))
    points, labels = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[range(len(rows)), labels].sum() <= (points**2).sum() / 2
    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(segments.member_segments(spark, data_dir)) == rows


def test_identical_members_share_a_segment(spark):
    profiles = spark.createDataFrame(
        [(name, 1, 9.5, 2.0) for name in "abc"], PROFILE_SCHEMA
    )
    assert (
        collect_sorted_rows(segments.segment_members(profiles), "segment") == [(0,)] * 3
    )


@pytest.mark.parametrize("members", [1, 2, 6])
def test_segment_count_is_capped_by_member_count(spark, members):
    profiles = spark.createDataFrame(
        [(f"{n}", 3**n, 9.5, 2.0) for n in range(members)], PROFILE_SCHEMA
    )
    actual = {row.segment for row in segments.segment_members(profiles).collect()}
    assert actual == set(range(min(members, 5)))


def area_under_curve(scores, labels):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


@on_sample_tables
def test_lapse_model_matches_recency_baseline_auc_and_is_calibrated(spark, data_dir):
    predictions = lapse.member_lapse_model(spark, data_dir).toPandas()
    baseline_auc = area_under_curve(predictions.days_idle, predictions.lapsed)
    assert (
        area_under_curve(predictions.lapse_probability, predictions.lapsed)
        >= baseline_auc - 0.05
    )
    assert abs(predictions.lapse_probability.mean() - predictions.lapsed.mean()) <= 0.1


@on_sample_tables
def test_lapse_model_does_not_leak_data_after_cutoff(spark, data_dir):
    tier_df = read_table(spark, data_dir, "tier_archive")
    cutoff = date(2024, 2, 5)
    with_future, without_future = (
        collect_sorted_rows(
            lapse.predict_lapse_probabilities(df, cutoff),
            "party_id",
            "lapse_probability",
        )
        for df in (
            tier_df,
            tier_df.where(col("loyalty_event_time") < cutoff).repartition(3),
        )
    )
    assert with_future == without_future


def test_lapse_model_trains_on_short_history_and_warns_without_training_data(spark):
    visits = {f"regular {n}": range(-27, 0, 1 + n % 3) for n in range(10)}
    visits |= {f"gone {n}": [-27 + n] for n in range(10)}
    rows = [tier_row(party, day) for party in visits for day in visits[party]]

    def predict_by_party(history):
        tier_df = make_df(spark, history, schemas.TIER_HISTORY_SCHEMA)
        predictions = lapse.predict_lapse_probabilities(tier_df, date(2024, 3, 4))
        return dict(collect_sorted_rows(predictions, "party_id", "lapse_probability"))

    with warnings.catch_warnings(action="error", category=UserWarning):
        probabilities = predict_by_party(rows)
    assert all(
        (probability > 0.8) == party.startswith("gone")
        for party, probability in probabilities.items()
    )
    with pytest.warns(UserWarning, match="no lapse model"):
        assert predict_by_party([tier_row("new", -1)]) == {"new": 0.5}


@pytest.mark.filterwarnings("ignore:.*no lapse model")
def test_lapse_window_includes_start_and_excludes_end(spark):
    visits = {"first day": [-1, 0], "last day": [-9, 27], "too late": [-3, 28]}
    visits |= {"new": [0], "": [-1]}
    rows = [tier_row(party, day) for party in visits for day in visits[party]]
    predictions = lapse.predict_lapse_probabilities(
        make_df(spark, rows, schemas.TIER_HISTORY_SCHEMA), date(2024, 3, 4)
    )
    assert collect_sorted_rows(predictions, "party_id", "days_idle", "lapsed") == [
        ("first day", 1, False),
        ("last day", 9, False),
        ("too late", 3, True),
    ]
    assert all(0 < row.lapse_probability < 1 for row in predictions.collect())


@on_sample_tables
def test_forecast_beats_last_week_baseline_without_data_leakage(spark, data_dir):
    result = forecast.store_traffic_forecast(spark, data_dir)
    predictions = result.toPandas()
    model_sse = ((predictions.forecast - predictions.actual) ** 2).sum()
    baseline_sse = ((predictions.baseline - predictions.actual) ** 2).sum()
    assert model_sse <= 0.8 * baseline_sse and predictions.forecast.min() >= 0
    assert predictions.forecast.sum() == pytest.approx(
        predictions.actual.sum(), rel=0.4
    )
    train_df = read_table(spark, data_dir, "event_archive").where(
        "businessdaydate < '2024-02-19'"
    )
    without_future = forecast.forecast_traffic(train_df, date(2024, 2, 19))
    assert collect_sorted_rows(without_future.drop("actual")) == collect_sorted_rows(
        result.drop("actual")
    )


def test_forecast_reproduces_constant_weekly_seasonality(spark):
    cutoff = date(2024, 2, 21)
    days = [cutoff + timedelta(offset) for offset in range(-42, 7)]
    rows = [event(day=str(day)) for day in days for _ in range(day.weekday())]
    rows += [event(day="N/A"), event(store="opens later", day=str(cutoff))]
    predictions = forecast.forecast_traffic(
        make_df(spark, rows, schemas.EVENT_HISTORY_SCHEMA), cutoff
    )
    assert collect_sorted_rows(predictions) == [
        (
            "0042",
            day,
            day.weekday() * (day in days),
            day.weekday(),
            float(day.weekday()),
        )
        for day in (cutoff + timedelta(offset) for offset in range(14))
    ]


def group_by_member(df):
    grouped = defaultdict(set)
    for member, sku in df.select("member_key", "sku").collect():
        grouped[member].add(sku)
    return grouped


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    feed = read_feed(spark, data_dir)
    is_train = col("publish_time") < datetime(2024, 3, 25, tzinfo=UTC)
    train, holdout = (
        group_by_member(recommendations.extract_purchases(feed.where(c)))
        for c in (is_train, ~is_train)
    )
    recommended = group_by_member(recommendations.sku_recommendations(spark, data_dir))
    assert recommended.keys() == train.keys()
    assert all(len(skus - train[member]) == 10 for member, skus in recommended.items())

    buyer_counts = Counter(sku for skus in train.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    hits = sum(bool(recommended[member] & holdout[member]) for member in train)
    baseline_hits = sum(
        bool(
            holdout[member].intersection(
                [sku for sku in popular_skus if sku not in skus][:10]
            )
        )
        for member, skus in train.items()
    )
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_unpurchased_skus_when_few_remain(spark):
    purchases = [("all", f"s{n:02}", None if n % 3 else "d") for n in range(30)]
    purchases += [("most", sku, department) for _, sku, department in purchases[:27]]
    purchases_df = spark.createDataFrame(
        purchases, "member_key string, sku string, department string"
    )
    actual = collect_sorted_rows(recommendations.recommend(purchases_df))
    assert [row[:2] for row in actual] == [("most", 1), ("most", 2), ("most", 3)]
    assert {row[2] for row in actual} == {"s27", "s28", "s29"}
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_sorted_rows(recommendations.recommend(purchases_df)) == actual


def test_elasticity_handles_exact_fit_constant_demand_and_single_price(spark):
    observations = {
        "exact": [("12", "1"), ("6", "4"), ("3", "16"), ("0", "9"), ("6", "-1")],
        "flat": [("12", "2"), ("6", "2")],
        "one price": [("6", "1"), ("6.00", "5")],
    }
    lines = [
        sale_line(department=department, paid=paid, quantity=quantity)
        for department, points in observations.items()
        for paid, quantity in points
    ]
    actual = collect_sorted_rows(
        elasticity.fit_price_elasticity(
            make_df(spark, [make_message("m", document(lines=lines))])
        )
    )
    assert actual == [
        pytest.approx(("exact", 3, -2, 0, 1)),
        pytest.approx(("flat", 2, 0, math.log(2), None)),
        ("one price", 2, None, None, None),
    ]


def test_injected_anomalies_outrank_sales_typical_for_their_store(spark):
    rng = random.Random(3)
    normal_sales = {
        f"plain{n}": document(total=str(rng.randint(28, 32))) for n in range(200)
    }
    normal_sales |= {
        f"luxury{n}": document(store="luxury", total="9000") for n in range(200)
    }
    normal_sales["unreadable"] = document(total="N/A", lines=[])
    outliers = {
        "amount": document(total="90000"),
        "discount_percent": document(total="0.10"),
        "voided_lines": document(lines=[sale_line(VoidFlag="true")]),
        "returned_amount": document(lines=[sale_line(amount="-70")]),
        "keyed_lines": document(lines=[sale_line(EntryMethod="Keyed")]),
    }
    messages = make_df(
        spark,
        [
            make_message(name, content)
            for name, content in (normal_sales | outliers).items()
        ],
    )
    scores = anomalies.score_sales(anomalies.extract_sale_signals(messages))
    ranked = scores.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == len(normal_sales | outliers) and ranked[-1].anomaly_score >= 0
    top_signals = {row.message_id: row.top_signal for row in ranked[:5]}
    assert top_signals == {name: name for name in outliers}


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001"], indirect=True)
def test_anomaly_scores_match_brute_force_pairwise_comparison(spark, data_dir):
    rows = anomalies.transaction_anomaly_scores(spark, data_dir).collect()
    stores = np.array([row.retailstoreid for row in rows])
    signals = [[float(row[name] or 0) for name in anomalies.SIGNALS] for row in rows]
    bins = np.floor(8 * np.log1p(signals))
    for row, row_bins in zip(rows, bins, strict=True):
        store_tail = (bins >= row_bins)[stores == row.retailstoreid]
        tail_probs = (store_tail.sum(axis=0) + 20 * (bins >= row_bins).mean(axis=0)) / (
            len(store_tail) + 20
        )
        assert row.anomaly_score == pytest.approx(-np.log(tail_probs).sum())


@on_sample_tables
def test_anomaly_scores_rank_known_fraud_high(spark, data_dir):
    reviews = spark.read.parquet(f"{data_dir}/fraud_reviews.parquet")
    fraud_barcodes = (
        reviews.where("verdict = 'fraud' AND barcode != ''").toPandas().barcode
    )
    scored = anomalies.transaction_anomaly_scores(spark, data_dir).toPandas()
    assert (
        area_under_curve(scored.anomaly_score, scored.barcode.isin(fraud_barcodes))
        >= 0.85
    )
