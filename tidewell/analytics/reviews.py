"""Product review and moderation analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    length,
    max_by,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from tidewell.functions.text import lowercase_non_empty
from tidewell.functions.times import seconds_between
from tidewell.operators.frames import union_all
from tidewell.operators.graphs import connected_components
from tidewell.operators.lookups import lookup_join
from tidewell.operators.versions import get_latest_versions, get_all_versions
from tidewell.sources.schemas import DOCUMENT_VERSION
from tidewell.storage.scratch import materialize

RATING_SCALE = range(1, 6)


def has_status(*statuses: str) -> Column:
    """Check whether a review's moderation status exactly matches one of `statuses`."""
    return col("moderation_status").isin(*statuses)


def is_decided() -> Column:
    """Check whether a review has been approved or rejected."""
    return has_status("approved", "rejected")


def valid_rating() -> Column:
    """Return a review's rating, or null if it is not in `RATING_SCALE`."""
    return when(col("rating").isin(*RATING_SCALE), col("rating"))


def summarize_ratings(reviews: DataFrame) -> DataFrame:
    """Summarize each product's public (approved) and overall ratings, with counts by status."""
    statuses = ("approved", "pending", "rejected")
    approved_rating = when(has_status("approved"), col("rating"))
    return (
        get_latest_versions(reviews, "review_id")
        .filter(isnotnull("product_id") & valid_rating().isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("reviews"),
            *(count_if(has_status(status)).alias(status) for status in statuses),
            avg(approved_rating).alias("avg_rating"),
            avg("rating").alias("avg_rating_all"),
            array(
                *(count_if(approved_rating == stars) for stars in RATING_SCALE)
            ).alias("stars"),
        )
    )


def summarize_flag_outcomes(reviews: DataFrame) -> DataFrame:
    """Compute the rejection rate and mean wait time per flag (null for unflagged reviews).

    Wait time is measured from submission to the review's earliest approved or rejected version.
    """
    flags = array_distinct(lowercase_non_empty("flags"))
    state = struct(flags.alias("flags"), "moderation_status", "submitted_at")
    latest_reviews = (
        get_all_versions(reviews, "review_id")
        .groupBy("review_id")
        .agg(
            max_by(state, struct(*DOCUMENT_VERSION)).alias("state"),
            F.min(when(is_decided(), col("last_modified"))).alias("decided_at"),
        )
    )
    decided_count = count_if(is_decided())
    wait_seconds = when(is_decided(), seconds_between("submitted_at", "decided_at"))
    return (
        latest_reviews.select(
            "state.*", "decided_at", explode_outer("state.flags").alias("flag")
        )
        .groupBy("flag")
        .agg(
            count("*").alias("reviews"),
            decided_count.alias("decided"),
            try_divide(count_if(has_status("rejected")), decided_count).alias(
                "rejection_rate"
            ),
            try_divide(
                F.sum(wait_seconds).cast("double"), 3600 * count(wait_seconds)
            ).alias("avg_wait_hours"),
        )
    )


def find_review_rings(reviews: DataFrame, min_length: int = 30) -> DataFrame:
    """Find connected components of users who post identical texts of at least `min_length`.

    Each author is linked only to the text's author with the smallest user id, so the edge count is
    linear in the number of posts. Texts are hashed with SHA-256 to reduce shuffle size. A ring is
    identified by its smallest user id.
    """
    digest = when(length("review_text") >= min_length, unhex(sha2("review_text", 256)))
    posts = materialize(
        get_latest_versions(reviews, "review_id", text=digest)
        .select("text", "user_id")
        .dropna()
        .distinct()
    )
    shared_texts = materialize(
        posts.groupBy("text")
        .agg(F.min("user_id").alias("node"), count("*").alias("posters"))
        .filter(col("posters") > 1)
    )
    edges = lookup_join(posts, shared_texts, ["text"]).select("node", "user_id")
    members = connected_components(edges.toDF("a", "b"))
    component_texts = shared_texts.join(members, "node").select("component", "text")
    ring_stats = materialize(
        union_all([members, component_texts])
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            count("node").alias("ring_users"),
            count("text").alias("ring_texts"),
        )
    )
    ring_members = lookup_join(members, ring_stats, ["component"])
    return ring_members.drop("component").withColumnRenamed("node", "user_id")
