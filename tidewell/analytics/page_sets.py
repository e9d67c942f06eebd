"""Frequent itemset mining over the pages visited in each session.

Itemsets grow one page at a time, as in Apriori. MLlib's FP-growth has no limit on itemset size,
so a few long, similar sessions would make it enumerate all their subsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tidewell.analytics.navigation import get_session_pages
from tidewell.operators.frames import union_all
from tidewell.storage.scratch import materialize, materialize_with_count


def find_frequent_itemsets(
    sessions: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to `max_size` pages that meet `min_support` and occur at least twice.

    Each session extends only the frequent itemsets it contains, and only with pages that extended
    the same prefix in the previous iteration. The cost of even a very long session is therefore
    bounded by the frequent itemsets.
    """
    baskets, session_count = materialize_with_count(
        get_session_pages(sessions).withColumn("pages", array_distinct("pages"))
    )
    is_frequent = col("sessions") >= max(2, math.ceil(session_count * min_support))
    support = col("sessions") / max(session_count, 1)
    page_visits = baskets.select("session_id", explode("pages").alias("page"))
    frequent_pages = materialize(
        page_visits.groupBy("page")
        .agg(count("*").alias("sessions"))
        .filter(is_frequent)
        .select("page", support.alias("page_support"))
    )

    candidates = _build_weighted_baskets(
        page_visits.join(frequent_pages, "page", "left_semi")
    )
    itemsets = frequent_pages.select(
        array("page").alias("pages"), col("page_support").alias("expected")
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_prefixes(
            _prune_infrequent_extensions(candidates, itemsets) if levels else candidates
        )
        itemsets = materialize(
            candidates.select("prefix", "weight", explode("later").alias("page"))
            .groupBy("prefix", "page")
            .agg(F.sum("weight").alias("sessions"))
            .filter(is_frequent)
            .join(frequent_pages, "page")
            .join(itemsets.select(col("pages").alias("prefix"), "expected"), "prefix")
            .withColumn("pages", array_append("prefix", col("page")))
            .withColumn("expected", col("expected") * col("page_support"))
        )
        levels.append(itemsets)
    return union_all(levels).select(
        "pages",
        "sessions",
        support.alias("support"),
        (support / col("expected")).alias("lift"),
    )


def _build_weighted_baskets(page_visits: DataFrame) -> DataFrame:
    """Group sessions with the same pages into one candidate row, with their count as `weight`.

    A candidate row has an itemset `prefix`, initially empty, and the sorted `later` pages that
    can extend it.
    """
    baskets = (
        page_visits.groupBy("session_id")
        .agg(sort_array(collect_list("page")).alias("later"))
        .filter(size("later") > 1)
        .groupBy("later")
        .agg(count("*").alias("weight"))
    )
    return materialize(baskets).withColumn("prefix", array().cast("array<string>"))


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Emit one row per `later` page, appending it to `prefix` and keeping the pages after it."""
    return candidates.select("*", posexplode("later").alias("position", "page")).select(
        array_append("prefix", col("page")).alias("prefix"),
        F.slice("later", col("position") + 2, size("later")).alias("later"),
        "weight",
    )


def _prune_infrequent_extensions(
    candidates: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Keep only the `later` pages that extend `prefix` to one of the frequent `itemsets`."""
    extensions = itemsets.groupBy("prefix").agg(collect_list("page").alias("frequent"))
    return candidates.join(materialize(extensions), "prefix").select(
        "prefix", array_intersect("later", "frequent").alias("later"), "weight"
    )
