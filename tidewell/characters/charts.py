"""Aggregates for the catalogue dashboard.

Multi-valued fields are not split, and null is its own category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id

DIMENSIONS = ["universe", "gender", "marital", "teams"]


def build_dashboard_counts(characters: DataFrame) -> DataFrame:
    """Count characters per category for each of the four charts."""
    return (
        _deduplicate_characters(characters)
        .unpivot([], DIMENSIONS, "chart", "category")
        .groupBy("chart", "category")
        .agg(count("*").alias("character_count"))
    )


def build_cross_filter_cube(characters: DataFrame) -> DataFrame:
    """Count characters for all sixteen grouping sets to support cross-filtering between charts.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8 universe, 4 gender, 2 marital, 1 teams.
    Counts are pre-aggregated so that the cube does not expand every character into sixteen rows.
    """
    rolled_up = grouping_id().cast("int")
    return (
        _deduplicate_characters(characters)
        .groupBy(DIMENSIONS)
        .count()
        .cube(DIMENSIONS)
        .agg(rolled_up.alias("rolled_up"), F.sum("count").alias("character_count"))
        .select("rolled_up", *DIMENSIONS, "character_count")
    )


def _deduplicate_characters(characters: DataFrame) -> DataFrame:
    return characters.select("id", *DIMENSIONS).distinct()
