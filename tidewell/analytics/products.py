"""Analysis of product references in page views, recommendations and reviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    size,
    substr,
    transform,
    when,
)

from tidewell.functions.text import lowercase_non_empty
from tidewell.operators.frames import union_labelled
from tidewell.operators.temporal import flag_followed
from tidewell.operators.versions import get_latest_versions, newest, get_all_versions

PRODUCT_PAGE_PREFIX = "/product/"


def get_session_products(sessions: DataFrame) -> DataFrame:
    """Return sessions that viewed products, with the distinct lowercase ids as `products`."""

    def extract_product_id(page: Column) -> Column:
        suffix = substr(page, lit(len(PRODUCT_PAGE_PREFIX) + 1))
        return when(page.startswith(PRODUCT_PAGE_PREFIX), suffix).otherwise("")

    product_ids = transform(transform("pages_visited", lower), extract_product_id)
    return (
        get_latest_versions(
            sessions,
            "session_id",
            products=array_distinct(array_remove(product_ids, "")),
        )
        .filter(size("products") > 0)
        .select("session_id", "user_id", "start_time", "products")
    )


def find_orphan_references(
    prices: DataFrame,
    reviews: DataFrame,
    recommendations: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Find referenced products that have no price document, with reference counts per source."""
    recommended_ids = array_distinct(lowercase_non_empty("recommended_products"))
    references = {
        "reviews": get_latest_versions(reviews, "review_id").select("product_id"),
        "recommendation_lists": get_latest_versions(recommendations, "user_id").select(
            explode(recommended_ids).alias("product_id")
        ),
        "sessions": get_session_products(sessions).select(
            explode("products").alias("product_id")
        ),
    }
    priced_products = (
        get_all_versions(prices, "product_id").select("product_id").distinct()
    )
    return (
        union_labelled(references, "kind")
        .filter(col("product_id") != "")
        .groupBy("product_id")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in references))
        .join(priced_products, "product_id", "left_anti")
    )


def compute_recommendation_uptake(
    recommendations: DataFrame,
    sessions: DataFrame,
    attribution_window: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Compute the share of recommendations viewed within `attribution_window`, by list position.

    Every list shown counts, not only the latest version. An impression converts if the user's next
    view of the product falls within the window, which avoids joining impressions to all views.
    """
    list_keys = ["user_id", "last_updated"]
    impressions = (
        newest(get_all_versions(recommendations, *list_keys), list_keys, ["doc_id"])
        .select(*list_keys, posexplode(transform("recommended_products", lower)))
        .toDF("user_id", "time", "position", "product")
        .filter(col("product") != "")
    )
    views = get_session_products(sessions).select(
        "user_id", col("start_time").alias("time"), explode("products").alias("product")
    )
    return (
        flag_followed(
            impressions, views, ["user_id", "product"], "time", attribution_window
        )
        .groupBy((col("position") + 1).alias("list_position"))
        .agg(count("*").alias("offers"), count_if("is_followed").alias("taken"))
        .withColumn("uptake", col("taken") / col("offers"))
    )
