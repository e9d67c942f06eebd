"""Top-k similarity search by weighted set overlap, without materializing all item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tidewell.operators.kernels import compute_top_overlaps
from tidewell.operators.lookups import lookup_join
from tidewell.operators.ordered import with_row_number
from tidewell.operators.versions import top_n_per_key
from tidewell.storage.scratch import materialize, materialize_with_count

PIECE_ROWS = 2048


def top_overlaps(
    items: DataFrame, limit: int, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Return the top `limit` items (`other`) by shared `weight` for each `id`, including itself.

    `items` has `id` and `sets`, a sorted list of (number, weight). The result is exact, and ties go
    to the smaller id. Items with identical lists form a group (`family`), which is queried once and
    contributes only its first `limit` members as candidates. Candidates are split into blocks
    (`piece`) by descending total weight. Every query searches the first block; later blocks are
    pruned unless an upper bound shows they could contain a better match.
    """
    sets = col("sets").cast("array<struct<number: long, weight: long>>").alias("sets")
    total_weight = aggregate("sets.weight", lit(0).cast("long"), lambda acc, x: acc + x)
    sets_hash = struct(
        [xxhash64(lit(seed), "sets").alias(f"h{seed}") for seed in range(2)]
    )
    items = items.select("id", sets).withColumns(
        {"family": sets_hash, "lightness": -total_weight}
    )
    candidates = top_n_per_key(items, ["family"], ["id"], limit)
    candidates = with_row_number(candidates, ["lightness", "id"], "place")
    block_id = floor((col("place") - 1) / piece_rows)
    candidates, candidate_count = materialize_with_count(
        candidates.withColumn("piece", block_id)
    )
    queries = candidates.filter("rank_no = 1").withColumnRenamed("piece", "own_piece")

    matches = _search(
        queries.withColumn("piece", lit(0).cast("long")), candidates, limit
    )
    if candidate_count > piece_rows:
        extra_matches = _search(
            queries.join(
                _find_candidate_pieces(queries, candidates, matches, limit), "id"
            ),
            candidates,
            limit,
        )
        matches = top_n_per_key(
            matches.union(extra_matches), ["id"], [desc("weight"), "other"], limit
        )
    group_matches = matches.join(queries, "id").select("family", "other", "weight")
    return lookup_join(items.select("id", "family"), group_matches, ["family"]).drop(
        "family"
    )


def _search(queries: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Return each query's top `limit` candidates within the block given by its `piece` column."""
    tile_keys = ["own_piece", "piece"]
    queries = materialize(queries.select(*tile_keys, "id", "sets"))
    tile_candidates = candidates.join(
        materialize(queries.select(tile_keys).distinct()), "piece"
    ).select(queries.columns)
    id_type = queries.schema["id"].dataType.simpleString()
    return materialize(
        queries.groupBy(tile_keys)
        .cogroup(tile_candidates.groupBy(tile_keys))
        .applyInArrow(
            lambda query_table, candidate_table: compute_top_overlaps(
                limit, query_table, candidate_table
            ),
            f"id {id_type}, other {id_type}, weight BIGINT",
        )
    )


def _find_candidate_pieces(
    queries: DataFrame, candidates: DataFrame, matches: DataFrame, limit: int
) -> DataFrame:
    """Return the remaining blocks that could improve each query's current top `matches`.

    The overlap with any candidate in a block is bounded by both the total weight of the query's
    sets that occur in the block and the largest total weight of a candidate sharing one of them.
    """
    inverted_index = (
        candidates.filter("piece > 0")
        .withColumn("number", explode("sets.number"))
        .groupBy("number", "piece")
        .agg(F.min("id").alias("first"), F.min("lightness").alias("lightness"))
    )
    min_cost = greatest(-F.sum("weight"), F.min("lightness"))
    block_bounds = (
        queries.select("id", inline("sets"))
        .join(materialize(inverted_index), "number")
        .groupBy("id", "piece")
        .agg(
            struct(min_cost.alias("cost"), F.min("first").alias("other")).alias("hope")
        )
    )
    worst_match = F.max(struct((-col("weight")).alias("cost"), "other"))
    thresholds = matches.groupBy("id").agg(
        when(count("*") == limit, worst_match).alias("bar")
    )
    can_improve = isnull("bar") | (col("hope") < col("bar"))
    return (
        block_bounds.join(thresholds, "id", "left")
        .filter(can_improve)
        .select("id", "piece")
    )
