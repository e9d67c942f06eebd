"""Search analytics: session attribution, top phrases, reformulations and price filter coverage."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from tidewell.functions.columns import is_true
from tidewell.functions.json_values import as_number
from tidewell.functions.text import is_finite, search_phrase
from tidewell.functions.times import EPOCH, micros_since, seconds_between, week_of
from tidewell.operators.frames import union_all
from tidewell.operators.intervals import best_covering_interval
from tidewell.operators.lookups import lookup_join
from tidewell.operators.ordered import (
    first_after,
    last_before,
    sum_before,
    with_running,
)
from tidewell.operators.parsing import with_json_fields
from tidewell.operators.versions import get_latest_versions, top_n_per_key
from tidewell.storage.scratch import materialize


def attribute_to_sessions(searches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each search to the user's session at that time and flag whether it had a purchase.

    If sessions overlap, use the one that started last, breaking ties by the smallest session id.
    """
    latest_searches = get_latest_versions(searches, "query_id").withColumnRenamed(
        "searched_at", "time"
    )
    has_purchase = is_true(
        exists("actions", lambda action: lower(action) == "purchase")
    )
    latest_first = (-micros_since(EPOCH, "start_time")).alias("preference")
    session_intervals = get_latest_versions(
        sessions, "session_id", purchased=has_purchase
    ).select(
        "user_id",
        col("start_time").alias("start"),
        col("end_time").alias("end"),
        struct(latest_first, "session_id", "start_time", "purchased").alias("choice"),
    )
    return best_covering_interval(
        latest_searches, session_intervals, "user_id", "query_id"
    ).select(
        "query_id",
        "choice.session_id",
        seconds_between("choice.start_time", "time")
        .cast("double")
        .alias("seconds_into_session"),
        "choice.purchased",
    )


def find_top_phrases(searches: DataFrame, limit: int = 10) -> DataFrame:
    """Find the most frequent phrases per week and filter category, with their zero-result rate."""
    counts = (
        with_json_fields(_with_phrases(searches), "filters", ["category"])
        .groupBy(week_of("searched_at").alias("week_start"), "category", "phrase")
        .agg(
            count("*").alias("searches"),
            count_distinct("user_id").alias("users"),
            (count_if(col("results_count") == 0) / count("*")).alias("empty_share"),
        )
    )
    group_cols = ["week_start", "category"]
    ranked = top_n_per_key(counts, group_cols, [desc("searches"), "phrase"], limit)
    return ranked.select(
        *group_cols, "rank_no", "phrase", "searches", "users", "empty_share"
    )


def reformulations(
    searches: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find candidate synonyms: phrases that returned results right after a zero-result search."""
    search = struct("phrase", "searched_at", "results_count")
    user_searches = (
        _with_phrases(searches)
        .filter(isnotnull("user_id"))
        .select("user_id", "searched_at", "query_id", search.alias("next"))
    )
    pairs = with_running(
        user_searches,
        ["user_id"],
        ["searched_at", "query_id"],
        last=last_before("next"),
    )
    previous, current = col("last"), col("next")
    return (
        pairs.filter((previous["results_count"] == 0) & (current["results_count"] > 0))
        .filter(previous["phrase"] != current["phrase"])
        .filter(current["searched_at"] - previous["searched_at"] <= max_gap)
        .groupBy(
            previous["phrase"].alias("failed_phrase"),
            current["phrase"].alias("next_phrase"),
        )
        .agg(
            count("*").alias("reformulations"), count_distinct("user_id").alias("users")
        )
    )


def compute_price_coverage(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the matching product count and lowest price for each search with a price filter.

    Prices and filter bounds are sorted together with a cumulative product count. Each search then
    needs two lookups, regardless of the number of products. A missing bound means unbounded.
    """
    bounds = ["price_min", "price_max"]
    price_filters = materialize(
        with_json_fields(
            get_latest_versions(searches, "query_id"), "filters", bounds, as_number
        )
        .dropna(how="all", subset=bounds)
        .select("query_id", *bounds)
        .withColumn("low", coalesce("price_min", lit(-math.inf)))
        .withColumn("high", coalesce("price_max", lit(math.inf)))
    )
    cumulative_counts = _build_cumulative_price_counts(
        prices, price_filters.select(explode(array("low", "high")).alias("price"))
    )
    low_lookup = cumulative_counts.select(
        col("price").alias("low"), "below", "lowest_from_here"
    )
    high_lookup = cumulative_counts.select(col("price").alias("high"), "up_to_here")
    product_count = col("up_to_here") - col("below")
    with_low_counts = materialize(lookup_join(price_filters, low_lookup, ["low"]))
    return lookup_join(with_low_counts, high_lookup, ["high"]).select(
        "query_id",
        *bounds,
        greatest(product_count, lit(0)).alias("products"),
        when(product_count > 0, col("lowest_from_here")).alias("lowest_price"),
    )


def _with_phrases(searches: DataFrame) -> DataFrame:
    """Add a normalized `phrase` and keep searches with a timestamp and a non-empty phrase."""
    latest_searches = get_latest_versions(
        searches, "query_id", phrase=search_phrase("query_text")
    )
    return latest_searches.filter(isnotnull("searched_at") & (col("phrase") != ""))


def _build_cumulative_price_counts(
    prices: DataFrame, filter_bounds: DataFrame
) -> DataFrame:
    """Count products below and up to each price or bound; find the lowest price at or above it."""
    current_prices = (
        get_latest_versions(prices, "product_id")
        .filter(is_finite("current_price"))
        .select(
            col("current_price").alias("price"), col("current_price").alias("offer")
        )
    )
    price_counts = (
        union_all([current_prices, filter_bounds])
        .groupBy("price")
        .agg(count("offer").alias("here"), F.min("offer").alias("offer"))
    )
    cumulative_counts = with_running(
        price_counts, [], ["price"], below=sum_before("here"), next=first_after("offer")
    )
    return materialize(
        cumulative_counts.select(
            "price",
            "below",
            (col("below") + col("here")).alias("up_to_here"),
            coalesce("offer", "next").alias("lowest_from_here"),
        )
    )
