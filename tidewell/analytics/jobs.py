"""Analytics jobs that build shop reports from the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewell.analytics import (
    co_views,
    events,
    navigation,
    page_sets,
    prices,
    products,
    reviews,
    searches,
    tickets,
    users,
)
from tidewell.sources.tables import read_table, read_tables
from tidewell.storage.scratch import new_scratch_path
from tidewell.storage.store import save

# Default date range for the daily reports.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 31)


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily user sketches and use them to estimate daily, monthly and all-time active users."""
    sketches = users.build_daily_sketches(read_table(spark, data_dir, "session_docs"))
    saved_sketches = save(
        sketches, output or new_scratch_path(spark, "user_sketches"), "daily_users"
    )
    return users.estimate_active_users(saved_sketches)


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions, tickets, reviews, searches and recommendations in one row per user."""
    table_names = [
        "session_docs",
        "ticket_docs",
        "review_docs",
        "search_docs",
        "recommendation_docs",
    ]
    return users.build_user_overview(*read_tables(spark, data_dir, *table_names))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return users.count_rolling_active_users(read_table(spark, data_dir, "session_docs"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first session."""
    return users.compute_weekly_retention(read_table(spark, data_dir, "session_docs"))


def session_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent sessions in each hour, for capacity planning."""
    return users.compute_peak_concurrency(read_table(spark, data_dir, "session_docs"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session entries and exits."""
    return navigation.count_transitions(read_table(spark, data_dir, "session_docs"))


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage, from view to purchase."""
    return navigation.compute_funnel(read_table(spark, data_dir, "session_docs"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by weighted PageRank over page transitions."""
    return navigation.compute_page_rank(read_table(spark, data_dir, "session_docs"))


def checkout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout from each page within ten transitions."""
    return navigation.compute_reach_probability(
        read_table(spark, data_dir, "session_docs")
    )


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages have at least 0.5% of all views, in bounded memory."""
    return navigation.find_frequent_pages(read_table(spark, data_dir, "session_docs"))


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four pages that occur in at least 1% of sessions."""
    return page_sets.find_frequent_itemsets(read_table(spark, data_dir, "session_docs"))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five co-viewed products for each product, as input for recommendations."""
    return co_views.find_co_viewed_products(read_table(spark, data_dir, "session_docs"))


def orphan_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced products with no price document; no foreign key constraint prevents this."""
    table_names = ["price_docs", "review_docs", "recommendation_docs", "session_docs"]
    return products.find_orphan_references(*read_tables(spark, data_dir, *table_names))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a recommended product is viewed within a week, by list position."""
    tables = read_tables(spark, data_dir, "recommendation_docs", "session_docs")
    return products.compute_recommendation_uptake(*tables)


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's price history into validity intervals with the change ratio."""
    return prices.build_price_intervals(read_table(spark, data_dir, "price_docs"))


def current_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose current price is not their latest price by date."""
    return prices.audit_current_prices(read_table(spark, data_dir, "price_docs"))


def daily_price_level(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute the mean effective price per day and currency, forward-filling prices."""
    return prices.compute_daily_price_level(
        read_table(spark, data_dir, "price_docs"), first, last
    )


def review_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its product's price as of the submission time."""
    tables = read_tables(spark, data_dir, "review_docs", "price_docs")
    return prices.join_price_at_review_time(*tables)


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's public rating and its review counts by moderation status."""
    return reviews.summarize_ratings(read_table(spark, data_dir, "review_docs"))


def moderation_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each flag leads to rejection, and how long decisions take."""
    return reviews.summarize_flag_outcomes(read_table(spark, data_dir, "review_docs"))


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that post identical review texts, for moderation."""
    return reviews.find_review_rings(read_table(spark, data_dir, "review_docs"))


def search_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each search to its session and flag whether that session had a purchase."""
    tables = read_tables(spark, data_dir, "search_docs", "session_docs")
    return searches.attribute_to_sessions(*tables)


def top_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent search phrases per week and category."""
    return searches.find_top_phrases(read_table(spark, data_dir, "search_docs"))


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how users reformulate their query after a zero-result search."""
    return searches.reformulations(read_table(spark, data_dir, "search_docs"))


def search_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products matching each search's price filter and find their lowest price."""
    tables = read_tables(spark, data_dir, "search_docs", "price_docs")
    return searches.compute_price_coverage(*tables)


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Reconstruct the unresolved ticket backlog and its age at the end of each day."""
    return tickets.compute_daily_backlog(
        read_table(spark, data_dir, "ticket_docs"), first, last
    )


def support_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail resolution times, which the support view's mean hides."""
    return tickets.compute_resolution_percentiles(
        read_table(spark, data_dir, "ticket_docs")
    )


def sessions_before_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user's sessions and last page viewed in the day before each support ticket."""
    tables = read_tables(spark, data_dir, "ticket_docs", "session_docs")
    return tickets.summarize_preceding_sessions(*tables)


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct IP addresses by day, type and location, with subtotals."""
    return events.rollup(read_table(spark, data_dir, "event_docs"))
