"""User segmentation by session frequency, duration and page depth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    avg,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tidewell.functions.columns import all_not_null
from tidewell.functions.times import seconds_between
from tidewell.operators.versions import get_latest_versions
from tidewell.storage.scratch import materialize
from tidewell.storage.store import Store

FEATURES = ("frequency", "duration", "depth")

# Maps each feature name to its [mean, standard deviation].
Scaling = dict[str, list[float]]


def build_user_features(sessions: DataFrame) -> DataFrame:
    """Return each user's session count, plus log1p of that count, mean duration and mean pages."""
    seconds = seconds_between("start_time", "end_time")
    return materialize(
        get_latest_versions(
            sessions, "session_id", pages=array_size("pages_visited"), seconds=seconds
        )
        .filter(all_not_null("user_id", "pages") & (col("seconds") >= 0))
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            log1p(count("*")).alias("frequency"),
            log1p(avg("seconds")).alias("duration"),
            log1p(avg("pages")).alias("depth"),
        )
    )


def train(users: DataFrame, path: str, n_segments: int = 5) -> None:
    """Fit k-means on standardized features and publish the scaling parameters and centroids."""
    n_users, *feature_stats = users.agg(
        count("*"), *map(_mean_and_stddev, FEATURES)
    ).first()
    scaling = dict(zip(FEATURES, feature_stats, strict=True))
    centroids = [[0.0] * len(FEATURES)]
    if n_users:
        training_df = users.select(
            array_to_vector(array(_standardize_features(scaling))).alias("features")
        )
        model = KMeans(k=n_segments, seed=1, tol=0.02).fit(training_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    store = Store(users.sparkSession, path)
    store.state = {"scaling": scaling, "centres": centroids}
    store.publish()


def assign(users: DataFrame, path: str) -> DataFrame:
    """Assign each user to the stored model's nearest centroid and include the distance to it."""
    model = Store(users.sparkSession, path).state
    features = _standardize_features(model["scaling"])
    candidates = []
    for segment, centroid in enumerate(model["centres"]):
        squared_diffs = [
            (value - mean) ** 2 for value, mean in zip(features, centroid, strict=True)
        ]
        distance = sqrt(sum(squared_diffs))
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    assigned = users.withColumn("nearest", array_min(array(candidates)))
    return assigned.select("user_id", "sessions", "nearest.segment", "nearest.distance")


def _mean_and_stddev(feature: str) -> Column:
    # Floating-point error must not give a constant feature a nonzero standard deviation.
    stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature))
    return array(zeroifnull(avg(feature)), zeroifnull(stddev))


def _standardize_features(scaling: Scaling) -> list[Column]:
    return [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in scaling.items()
    ]
