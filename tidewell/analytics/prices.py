"""Price history analytics, based on the unordered list of changes in each product's document.

A change is valid if it has a date and a finite price. Changes on the same date are deduplicated
by keeping the last in the list. A product's changes come from one document, so window partitions
by product are bounded in size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    to_date,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tidewell.functions.text import is_finite
from tidewell.operators.temporal import join_as_of, explode_date_ranges
from tidewell.operators.versions import get_latest_versions, newest


def extract_price_points(prices: DataFrame) -> DataFrame:
    """Return one row per valid change: `product_id`, `currency`, `price_date` and `price`."""
    changes = (
        get_latest_versions(prices, "product_id")
        .select(
            "product_id",
            "currency",
            posexplode("price_changes").alias("position", "change"),
        )
        .filter(_is_valid_change(col("change")))
        .select("product_id", "currency", "change.*", "position")
    )
    return newest(changes, ["product_id", "price_date"], ["position"]).drop("position")


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Build each product's price validity intervals, with the ratio to the previous price."""
    date_window = Window.partitionBy("product_id").orderBy("price_date")
    return (
        extract_price_points(prices)
        .withColumn("previous", lag("price").over(date_window))
        .filter(~equal_null("price", "previous"))
        .select(
            "product_id",
            col("price_date").alias("valid_from"),
            lead("price_date").over(date_window).alias("valid_to"),
            "price",
            "currency",
            try_divide("price", "previous").alias("change_ratio"),
        )
    )


def audit_current_prices(prices: DataFrame) -> DataFrame:
    """Find products whose current price is not their latest price by date, with the likely cause.

    The source copies the list's last element, so an unsorted list is reported as `out_of_order`.
    """

    def to_sortable_change(change: Column, position: Column) -> Column:
        sortable = struct(change["price_date"], position, change.alias("change"))
        return when(_is_valid_change(change), sortable)

    price = col("current_price")
    products = get_latest_versions(
        prices,
        "product_id",
        current_price=when(is_finite(price), price),
        latest=array_max(transform("price_changes", to_sortable_change))["change"],
        listed_last=try_element_at("price_changes", lit(-1))["price"],
    )
    finding = (
        when(price.isNull(), "no_price")
        .when(isnull("latest"), "no_history")
        .when(price == col("latest.price"), None)
        .when(price == col("listed_last"), "out_of_order")
        .otherwise("mismatch")
    )
    return products.select(
        "product_id",
        finding.alias("finding"),
        "current_price",
        col("latest.price").alias("latest_price"),
        col("latest.price_date").alias("latest_date"),
    ).filter(isnotnull("finding"))


def compute_daily_price_level(
    prices: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the mean end-of-day price and count increases and decreases per day and currency."""
    # Changes before the period only determine the opening price, so clamp them to the prior day.
    effective_date = greatest(to_date("price_date"), lit(first_day - timedelta(days=1)))
    points = (
        extract_price_points(prices)
        .withColumn("set_on", effective_date)
        .filter(col("set_on") <= last_day)
    )
    day_window = Window.partitionBy("product_id").orderBy("set_on")
    intervals = newest(points, ["product_id", "set_on"], ["price_date"]).select(
        "currency",
        "price",
        lag("price").over(day_window).alias("previous"),
        greatest("set_on", lit(first_day)).alias("first_day"),
        coalesce(date_sub(lead("set_on").over(day_window), 1), lit(last_day)).alias(
            "last_day"
        ),
    )
    daily_totals = explode_date_ranges(
        intervals,
        ["currency"],
        products=count("*"),
        total=F.sum("price"),
        raised=count_if(col("price") > col("previous")),
        lowered=count_if(col("price") < col("previous")),
    )

    def zero_unless_first_day(column: str) -> Column:
        return when(col("day") == col("first_day"), col(column)).otherwise(0)

    return daily_totals.groupBy(col("day").alias("price_day"), "currency").agg(
        F.sum("products").alias("products"),
        (F.sum("total") / F.sum("products")).alias("mean_price"),
        F.sum(zero_unless_first_day("raised")).alias("raised"),
        F.sum(zero_unless_first_day("lowered")).alias("lowered"),
    )


def join_price_at_review_time(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each review to its product's price as of the submission time, if there was one."""
    latest_reviews = get_latest_versions(reviews, "review_id").select(
        "review_id", "product_id", "rating", col("submitted_at").alias("price_date")
    )
    return join_as_of(
        latest_reviews, extract_price_points(prices), ["product_id"], "price_date"
    ).select(
        "review_id",
        "product_id",
        "rating",
        "match.price",
        "match.price_date",
        "match.currency",
    )


def _is_valid_change(change: Column) -> Column:
    return change["price_date"].isNotNull() & is_finite(change["price"])
