"""Replay a stored table as a stream in arrival order, e.g. for a backfill."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tidewell.plans.schedule import RUN_TIMES, RunTimes, visible_at
from tidewell.sources.endpoint import Endpoint
from tidewell.storage.store import Store


def replay_as_streams(
    df: DataFrame,
    path: str,
    run_times: RunTimes = RUN_TIMES,
    arrival_col: str = "stored_at",
) -> Iterator[DataFrame]:
    """For each run, append newly arrived rows to a staging directory and yield it as a stream.

    A consumer run on every yielded stream with the same checkpoint gets one micro-batch per run
    and restarts between runs. The arrival high-water mark is persisted at `path`, so subsequent
    calls copy only later rows. After a crash, one run's rows may be copied again.
    """
    spark = df.sparkSession
    staging = Endpoint(f"{path}/rows")
    progress_store = Store(spark, path)
    for run_time in run_times:
        high_water_mark = lit(progress_store.state.get("last_arrival")).cast(
            "timestamp_ntz"
        )
        batch_df = visible_at(df, run_time, arrival_col).filter(
            high_water_mark.isNull() | (col(arrival_col) > high_water_mark)
        )
        observation = Observation()
        new_high_water_mark = (
            greatest(F.max(arrival_col), high_water_mark)
            .cast("string")
            .alias("last_arrival")
        )
        staging.append(batch_df.observe(observation, new_high_water_mark))
        progress_store.state.update(observation.get)
        progress_store.publish()
        yield staging.read_stream(spark, dict(df.dtypes))
