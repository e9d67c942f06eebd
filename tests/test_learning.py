"""Tests for model quality on held-out data and for the absence of label leakage."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, upper, when

from tests.builders import event, session, ticket
from tests.support import at, raw_table, collect_sorted_rows, uuid, write_tables
from tidewell.analytics.products import get_session_products
from tidewell.functions.times import timestamp
from tidewell.learning import classifiers, jobs, segments, topics, traffic
from tidewell.sources.tables import read_table
from tidewell.storage.store import Store


def test_risk_ranks_rejected_reviews_above_approved_ones(spark, sample_dir, path):
    scored = jobs.moderation_classifier(spark, sample_dir, path).collect()
    rejected = np.array([row.risk for row in scored if row.rejected])
    approved = np.array([row.risk for row in scored if row.rejected is False])
    auc = (np.sign(rejected[:, None] - approved).mean() + 1) / 2

    assert all(0 <= row.risk <= 1 for row in scored)
    assert auc >= 0.8
    assert Store(spark, path).state["area_under_roc"] == pytest.approx(auc)


def test_risk_depends_on_text_rating_and_flags_without_label_leakage(spark, path):
    # Synthetic reviews.
    spam = {"review_text": "BUY pills", "rating": 5, "flags": ["Spam", None]}
    genuine = {"review_text": "Fits well 😀", "rating": 4, "flags": []}
    reviews = [
        *[spam | {"moderation_status": "rejected", "submitted_at": at("01-01")}] * 5,
        *[genuine | {"moderation_status": "approved", "submitted_at": at("01-01")}] * 5,
        spam | {"moderation_status": "approved", "submitted_at": jobs.SPLIT},
        spam | {"moderation_status": "pending", "submitted_at": at("01-01")},
        genuine | {"moderation_status": "rejected"},
        {},
    ]
    documents = [
        row | {"doc_id": i, "review_id": uuid(i)} for i, row in enumerate(reviews)
    ]

    reviews_df = raw_table(spark, "review_docs", *documents)
    scored = collect_sorted_rows(
        classifiers.score_reviews(reviews_df, jobs.SPLIT, path)
    )
    _, labels, risks = zip(*scored, strict=True)
    assert labels == (False, None, True, None)
    assert risks[0] == risks[1] > 0.9
    assert risks[2] < 0.1
    assert risks[3] == pytest.approx(0.5)


def test_out_of_vocabulary_tickets_get_majority_class(spark, path):
    holdout_fields = {"created_at": jobs.SPLIT, "issue_type": None}
    tickets = [
        *(ticket(i) for i in range(3)),
        ticket(3, issue_type="Technical", messages=["crash"]),
        ticket(4, created_at=None),
        ticket(5, messages=None, **holdout_fields),
        ticket(6, messages=[None, "hello"], **holdout_fields),
        ticket(7, messages=["crash"], **holdout_fields),
    ]
    routed = classifiers.route_tickets(
        raw_table(spark, "ticket_docs", *tickets), jobs.SPLIT, path
    )
    # Each of the three class counts gets +1 from the empty example and +1 from Laplace smoothing.
    smoothed_prior = pytest.approx((3 + 2) / (3 + 3 * 2))
    assert collect_sorted_rows(routed) == [
        (uuid(i), None, "billing", smoothed_prior) for i in (5, 6, 7)
    ]


def test_ticket_routing_depends_only_on_text(spark, sample_dir, path, tmp_path):
    routed = jobs.ticket_issue_classifier(spark, sample_dir, path)
    labeled = [
        row for row in routed.collect() if row.issue_type in classifiers.ISSUE_TYPES
    ]
    accuracy = np.mean([row.issue_type == row.predicted_type for row in labeled])
    assert accuracy >= 0.7
    assert Store(spark, path).state["accuracy"] == pytest.approx(accuracy)

    is_train = col("created_at") < timestamp(jobs.SPLIT)
    perturbed_df = read_table(spark, sample_dir, "ticket_docs").withColumns(
        {
            "issue_type": when(is_train, col("issue_type")).otherwise("general"),
            "messages": array(upper(get("messages", 0)), lit("invoice refund")),
        }
    )
    rerouted = classifiers.route_tickets(
        perturbed_df, jobs.SPLIT, str(tmp_path / "model")
    )
    assert collect_sorted_rows(rerouted.drop("issue_type")) == collect_sorted_rows(
        routed.drop("issue_type")
    )


def test_recommendations_exclude_viewed_products_and_beat_popularity_baseline(
    spark, data_dir, odd_dir, path
):
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    user_recs = defaultdict(list)
    for visit in (
        get_session_products(read_table(spark, data_dir, "session_docs"))
        .dropna()
        .collect()
    ):
        (train_views if visit.start_time < jobs.SPLIT else test_views)[
            visit.user_id
        ].update(visit.products)
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    by_popularity = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    recommended = collect_sorted_rows(jobs.product_recommender(spark, data_dir, path))
    for user, _, product, _ in recommended:
        user_recs[user].append(product)

    assert recommended == sorted(recommended, key=lambda row: (row[0], -row[3]))
    hits = baseline_hits = 0
    for user, products in train_views.items():
        unseen = [product for product in by_popularity if product not in products]
        assert (
            len(user_recs[user])
            == len(set(user_recs[user]) & set(unseen))
            == min(10, len(unseen))
        )
        hits += not test_views[user].isdisjoint(user_recs[user])
        baseline_hits += not test_views[user].isdisjoint(unseen[:10])
    # The tables in odd_dir are random, so there is no signal to learn.
    assert hits > baseline_hits or data_dir == odd_dir

    store = Store(spark, path)
    assert store.state == {"hits": hits, "baseline_hits": baseline_hits}
    stored = store["user_recommendations"].read()
    assert dict(collect_sorted_rows(stored, "user_id", "recommended_products")) == {
        user: products for user, products in user_recs.items() if products
    }


def test_segments_have_low_inertia_and_match_stored_centroids(spark, data_dir, path):
    assignments = collect_sorted_rows(jobs.user_segments(spark, data_dir, path))
    users = segments.build_user_features(read_table(spark, data_dir, "session_docs"))
    features = np.array(
        [row[1:] for row in collect_sorted_rows(users, "user_id", *segments.FEATURES)]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.linalg.norm(
        points[:, None] - Store(spark, path).state["centres"], axis=2
    )
    nearest = distances.argmin(axis=1)

    assert [row[2] for row in assignments] == list(nearest)
    assert [row[3] for row in assignments] == pytest.approx(distances.min(axis=1))
    clusters = [points[nearest == segment] for segment in range(5)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert inertia <= 0.55 * (points**2).sum()


def test_forecast_beats_previous_week_baseline_without_leakage(spark, sample_dir, path):
    forecast = collect_sorted_rows(jobs.event_volume_forecast(spark, sample_dir, path))
    metrics = Store(spark, path).state
    assert len(forecast) == 4 * 168
    assert all(0 <= row[3] < math.inf for row in forecast)
    assert metrics["squared_error"] == pytest.approx(
        sum((row[2] - row[3]) ** 2 for row in forecast)
    )
    assert metrics["squared_error"] < metrics["baseline_squared_error"]

    spike_df = raw_table(spark, "event_docs", *(event(i, "03-25") for i in range(500)))
    events = read_table(spark, sample_dir, "event_docs").unionByName(spike_df)
    forecast_with_spike = collect_sorted_rows(
        traffic.forecast_volume(events, at("01-01"), at("03-25"))
    )
    assert [row[3] for row in forecast_with_spike] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_anomaly_detection_flags_login_spike_but_not_busy_gateway(spark):
    rng = random.Random(7)
    addresses = ["gateway"] * 3000 + [f"home {i % 50}" for i in range(500)]
    events = [
        event(
            i,
            "01-01",
            "login",
            ip,
            event_time=at("01-01") + timedelta(days=7 * rng.random()),
        )
        for i, ip in enumerate(addresses)
    ]
    events += [event(10_000 + i, "01-04 03:10", "login", "home 7") for i in range(15)]

    anomalies = traffic.rank_anomalies(raw_table(spark, "event_docs", *events)).filter(
        "is_anomaly"
    )
    assert collect_sorted_rows(anomalies, "rank_no", "ip", "hour_start") == [
        (1, "home 7", at("01-04 03:00"))
    ]


def test_topic_model_recovers_synthetic_topics(spark, path):
    # Synthetic messages.
    topic_words = {
        "money": "refund invoice charge card fee",
        "bugs": "crash error screen freeze app",
    }
    rng = random.Random(7)
    tickets = [
        ticket(
            i,
            issue_type=topic,
            messages=["the", *rng.choices(topic_words[topic].split(), k=12)],
        )
        for i, topic in enumerate(list(topic_words) * 30)
    ]
    tickets.append(ticket(99, issue_type="silent", messages=None))

    topics_df = topics.discover_topics(
        raw_table(spark, "ticket_docs", *tickets), path, topics=2
    )
    top_terms = collect_sorted_rows(
        topics_df.select("issue_type", F.slice("topic_terms", 1, 5)).distinct()
    )
    assert [(topic, terms and sorted(terms)) for topic, terms in top_terms] == [
        ("bugs", sorted(topic_words["bugs"].split())),
        ("money", sorted(topic_words["money"].split())),
        ("silent", None),
    ]


def test_classifier_vocabulary_is_not_capped_at_20k_terms(spark, path):
    # Synthetic messages.
    filler = " ".join(f"common{i}" for i in range(21_000))
    cases = itertools.product(["01-01", "01-02", "03-02"], classifiers.ISSUE_TYPES)
    tickets = [
        ticket(
            i, issue_type=label, messages=[f"{filler} about{label}"], created_at=at(day)
        )
        for i, (day, label) in enumerate(cases)
    ]
    routed = classifiers.route_tickets(
        raw_table(spark, "ticket_docs", *tickets), jobs.SPLIT, path
    )
    assert [row.predicted_type == row.issue_type for row in routed.collect()] == [
        True
    ] * 3


def test_recommender_associates_products_viewed_far_apart_in_session(spark, tmp_path):
    rng = random.Random(7)

    def build_session(user: int) -> dict:
        preferred = [f"{user % 4}-{i}" for i in rng.sample(range(30), 12)]
        padded = [
            f"{name}-{user}-{i}" if i else name for name in preferred for i in range(5)
        ]
        return session(
            user, user_id=uuid(user), pages_visited=[f"/product/{p}" for p in padded]
        )

    data_dir = write_tables(tmp_path, session_docs=map(build_session, range(120)))
    top_recs = jobs.product_recommender(spark, data_dir).filter("rank_no = 1").collect()
    assert {row.user_id: row.product_id.split("-")[:-1] for row in top_recs} == {
        uuid(user): [str(user % 4)] for user in range(120)
    }
