"""Run schedule for historical replays, where each run reads only data that arrived before it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewell.functions.times import timestamp

RunTimes = Sequence[datetime | None]

# Default run times for a replay. `None` is a run with no cutoff.
RUN_TIMES: RunTimes = (datetime(2025, 3, 1), datetime(2025, 3, 20), None)


def visible_at(
    df: DataFrame, run_time: datetime | None, arrival_col: str = "stored_at"
) -> DataFrame:
    """Return the rows that arrived before `run_time`, or all rows if it is None."""
    return df if run_time is None else df.filter(col(arrival_col) < timestamp(run_time))
