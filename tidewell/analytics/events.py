"""Event log aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, count, count_distinct, grouping_id, to_date

from tidewell.operators.parsing import with_json_fields
from tidewell.operators.versions import get_latest_versions


def rollup(events: DataFrame) -> DataFrame:
    """Count events and distinct IP addresses by day, type and location, with subtotals.

    `detail_level` is the number of those columns that a row is grouped by.
    """
    group_cols = ["event_date", "event_type", "location"]
    latest_events = get_latest_versions(
        events, "event_id", event_date=to_date("event_time")
    )
    return (
        with_json_fields(latest_events, "details", ["ip", "location"])
        .rollup(group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("detail_level"),
            count("*").alias("event_count"),
            count_distinct("ip").alias("addresses"),
        )
        .select("detail_level", *group_cols, "event_count", "addresses")
    )
