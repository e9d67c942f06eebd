"""Read text files as numbered lines, so a malformed line is traceable and cannot affect others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tidewell.operators.ordered import sum_before, with_running
from tidewell.session import configure_session
from tidewell.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` into `line_id`, `file_name`, `line_no` and `line_text` columns.

    `line_no` starts at 1 in each file, and `line_id` runs across all files in file name order.
    Large files are read in parallel blocks. Only the per-block line counts are sorted, not the
    lines themselves.
    """
    text_df = configure_session(spark).read.text(path)
    # Positions are consecutive within a block. Materialize them, as a rescan may change them.
    lines = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("size"), F.min("position").alias("first_position"))
        .transform(
            with_running, ["file_name"], ["block"], before_in_file=sum_before("size")
        )
        .transform(
            with_running, [], ["file_name", "block"], before_overall=sum_before("size")
        )
    )
    line_no_in_block = col("position") - col("first_position") + 1
    return lines.join(materialize(block_offsets), ["file_name", "block"]).select(
        (col("before_overall") + line_no_in_block).alias("line_id"),
        "file_name",
        (col("before_in_file") + line_no_in_block).alias("line_no"),
        "line_text",
    )
