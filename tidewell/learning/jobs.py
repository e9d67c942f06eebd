"""Machine learning jobs that run on a data directory.

Prediction jobs train on data before `split`. They publish their predictions to `output` together
with their holdout metrics, which are also logged.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewell.analytics.products import get_session_products
from tidewell.functions.times import timestamp
from tidewell.learning import classifiers, recommender, segments, topics, traffic
from tidewell.sources.tables import read_table
from tidewell.storage.scratch import materialize, new_scratch_path
from tidewell.storage.store import Store

log = logging.getLogger(__name__)

SPLIT = datetime(2025, 3, 1)


def moderation_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Train on past moderation decisions and score new and pending reviews for rejection risk."""
    store = Store(spark, output or new_scratch_path(spark, "moderation"))
    model_path = store.new_path()
    reviews = read_table(spark, data_dir, "review_docs")
    scored = store.overwrite(
        "risks", classifiers.score_reviews(reviews, split, model_path)
    )
    _publish_metrics(
        store, model=model_path, area_under_roc=classifiers.area_under_roc(scored)
    )
    return scored


def ticket_issue_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Route new tickets by predicting their issue type from the first message."""
    store = Store(spark, output or new_scratch_path(spark, "routing"))
    model_path = store.new_path()
    tickets = read_table(spark, data_dir, "ticket_docs")
    predictions = store.overwrite(
        "routes", classifiers.route_tickets(tickets, split, model_path)
    )
    _publish_metrics(
        store, model=model_path, accuracy=classifiers.accuracy(predictions)
    )
    return predictions


def product_recommender(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Recommend ten products per user and evaluate them against a popularity baseline."""
    store = Store(spark, output or new_scratch_path(spark, "recommender"))
    sessions = materialize(
        get_session_products(read_table(spark, data_dir, "session_docs")).dropna()
    )
    is_training = col("start_time") < timestamp(split)
    train_views = materialize(recommender.viewed(sessions.filter(is_training)))
    baseline = materialize(recommender.recommend_most_viewed(train_views))
    recommended = store.overwrite(
        "ranked", recommender.recommend(train_views, baseline)
    )
    store.overwrite(
        "user_recommendations", recommender.to_recommendation_lists(recommended, split)
    )
    test_views = recommender.viewed(sessions.filter(~is_training))
    _publish_metrics(
        store,
        hits=recommender.count_hits(recommended, test_views),
        baseline_hits=recommender.count_hits(baseline, test_views),
    )
    return recommended


def event_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = datetime(2025, 1, 1),
    split: datetime = datetime(2025, 3, 25),
) -> DataFrame:
    """Forecast one week of hourly event counts per type for capacity planning.

    The forecast is evaluated against a previous-week baseline.
    """
    store = Store(spark, output or new_scratch_path(spark, "forecast"))
    events = read_table(spark, data_dir, "event_docs")
    forecast = store.overwrite(
        "forecast", traffic.forecast_volume(events, start, split)
    )
    _publish_metrics(store, **traffic.compute_squared_errors(forecast))
    return forecast.drop("week_before")


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into five segments, using the activity view's metrics as features."""
    model_path = output or new_scratch_path(spark, "segments")
    user_features = segments.build_user_features(
        read_table(spark, data_dir, "session_docs")
    )
    segments.train(user_features, model_path)
    return segments.assign(user_features, model_path)


def event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each address's hourly activity by anomaly score to detect spikes, e.g. in logins."""
    return traffic.rank_anomalies(read_table(spark, data_dir, "event_docs"))


def ticket_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find topics more granular than the three issue types and return each ticket's topic mixture."""
    store = Store(spark, output or new_scratch_path(spark, "ticket_topics"))
    model_path = store.new_path()
    tickets = read_table(spark, data_dir, "ticket_docs")
    topic_mixtures = store.overwrite(
        "mixes", topics.discover_topics(tickets, model_path)
    )
    _publish_metrics(store, model=model_path)
    return topic_mixtures


def _publish_metrics(store: Store, **figures) -> None:
    store.state = figures
    store.publish()
    log.info("%s: %s", store.path, figures)
