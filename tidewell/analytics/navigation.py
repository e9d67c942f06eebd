"""Clickstream analysis. Page paths are compared in lowercase; empty paths are ignored."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    to_date,
    when,
)

from tidewell.functions.text import lowercase_non_empty
from tidewell.operators.frames import from_rows, join_null_safe
from tidewell.operators.graphs import propagate
from tidewell.operators.versions import get_latest_versions
from tidewell.storage.scratch import materialize

# Funnel actions in order, mapped to the names of their count columns.
FUNNEL_STAGES = {
    "view": "viewed",
    "add_to_cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}

# Virtual PageRank node that holds the total score of the dangling nodes. No page has this id.
_DANGLING_MASS_NODE = -1


def get_session_pages(sessions: DataFrame) -> DataFrame:
    """Return each session's `pages` in visit order, excluding sessions with no pages."""
    latest_sessions = get_latest_versions(
        sessions, "session_id", pages=lowercase_non_empty("pages_visited")
    )
    return latest_sessions.filter(size("pages") > 0).select("session_id", "pages")


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count occurrences and sessions per transition, with its share of the source page's total.

    Session entries have a null `from_page` and exits have a null `to_page`.
    """
    transitions = materialize(
        _extract_transitions(sessions)
        .groupBy("session_id", "from_page", "to_page")
        .count()
        .groupBy("from_page", "to_page")
        .agg(F.sum("count").alias("moves"), count("*").alias("sessions"))
    )
    totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("total"))
    return (
        join_null_safe(transitions, totals, ["from_page"], "inner")
        .withColumn("share", col("moves") / col("total"))
        .drop("total")
    )


def compute_funnel(sessions: DataFrame) -> DataFrame:
    """Count daily sessions reaching each funnel stage, requiring the actions to occur in order."""

    def advance_stage(stage: Column, action: Column) -> Column:
        expected_action = get(lit(list(FUNNEL_STAGES)), stage)
        return when(lower(action) == expected_action, stage + 1).otherwise(stage)

    reached = col("reached")
    stage_counts = (
        count_if(reached > i).alias(name)
        for i, name in enumerate(FUNNEL_STAGES.values())
    )
    return (
        get_latest_versions(
            sessions, "session_id", reached=aggregate("actions", lit(0), advance_stage)
        )
        .filter(isnotnull("start_time"))
        .groupBy(to_date("start_time").alias("session_date"))
        .agg(count("*").alias("sessions"), *stage_counts)
    )


def compute_page_rank(
    sessions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over page transitions. Scores sum to 1.

    A dangling node's score is redistributed over all pages. To avoid a separate pass, every edge
    into a dangling node is copied to a virtual node, which has an edge to every page.
    """
    pages, links = _build_page_graph(sessions)
    page_count, dangling_count = pages.agg(
        count("*"), count_if(isnull("onward"))
    ).first()
    uniform_score = 1 / max(page_count, 1)
    dangling_mass_rows = [(_DANGLING_MASS_NODE, dangling_count * uniform_score)]
    nodes = (
        pages.select("node", lit(uniform_score).alias("value"))
        .unionByName(
            from_rows(
                sessions.sparkSession, dangling_mass_rows, "node BIGINT, value DOUBLE"
            )
        )
        .withColumn("base", (1 - damping) * col("value"))
    )
    targets = array_compact(
        array("target", when(col("is_to_dead_end"), _DANGLING_MASS_NODE))
    )
    transition_edges = links.select(
        "source", explode(targets), col("moves") / col("onward")
    )
    edges = (
        transition_edges.union(nodes.select(lit(_DANGLING_MASS_NODE), "node", "value"))
        .toDF("source", "target", "weight")
        .withColumn("weight", damping * col("weight"))
    )
    scores = propagate(nodes, edges, iterations)
    return pages.join(scores, "node").select("page", col("value").alias("score"))


def compute_reach_probability(
    sessions: DataFrame, goal_page: str = "/checkout", max_steps: int = 10
) -> DataFrame:
    """Compute each page's probability of reaching `goal_page` within `max_steps` transitions."""
    pages, links = _build_page_graph(sessions)
    is_goal = col("page") == goal_page
    goal_indicator = is_goal.cast("double")
    nodes = pages.select(
        "node", goal_indicator.alias("base"), goal_indicator.alias("value")
    )
    # Reverse the edges so probability propagates from each transition's target to its source.
    edges = links.filter(~is_goal).select(
        col("target").alias("source"),
        col("source").alias("target"),
        (col("moves") / col("visits")).alias("weight"),
    )
    # Clamp because floating-point rounding can push a sum of probabilities slightly above 1.
    probability = least("value", lit(1.0))
    page_probabilities = pages.join(propagate(nodes, edges, max_steps), "node")
    return page_probabilities.select("page", "visits", probability.alias("probability"))


def find_frequent_pages(
    sessions: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find pages with at least `min_share` of all views, in memory independent of the page count.

    A single pass builds a mergeable frequent-items sketch and counts all views. The sketch never
    underestimates, and overestimates a share by less than a tenth of `min_share`. Counts are
    exact as long as all pages fit in the sketch.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    top_k = call_function("approx_top_k", col("page"), lit(k), lit(max_items_tracked))
    return (
        get_session_pages(sessions)
        .select(explode("pages").alias("page"))
        .agg(top_k.alias("top"), count("*").alias("total_views"))
        .select(inline("top").alias("page", "approx_views"), "total_views")
        .filter(col("approx_views") >= col("total_views") * min_share)
    )


def _extract_transitions(sessions: DataFrame) -> DataFrame:
    """Return one row per transition. Null padding from `arrays_zip` produces the exit row."""
    from_pages = array_prepend("pages", lit(None).cast("string"))
    pairs = inline(arrays_zip(from_pages, "pages")).alias("from_page", "to_page")
    return get_session_pages(sessions).select("session_id", pairs)


def _build_page_graph(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pages and their links, with integer node ids so iterations avoid path strings.

    Each page has `visits` and `onward`, its outgoing transition count (null for a dangling node).
    Each link has `source`, `target`, `moves`, `is_to_dead_end` and the columns of its source page.
    """
    transitions = materialize(
        _extract_transitions(sessions)
        .filter(isnotnull("from_page"))
        .groupBy(col("from_page").alias("page"), "to_page")
        .agg(count("*").alias("moves"))
    )
    outgoing_count = F.sum(when(isnotnull("to_page"), col("moves")))
    page_stats = transitions.groupBy("page").agg(
        F.sum("moves").alias("visits"), outgoing_count.alias("onward")
    )
    pages = materialize(page_stats.withColumn("node", monotonically_increasing_id()))
    targets = pages.select("page", "node", isnull("onward"))
    links = transitions.join(pages.withColumnRenamed("node", "source"), "page").join(
        targets.toDF("to_page", "target", "is_to_dead_end"), "to_page"
    )
    return pages, links
