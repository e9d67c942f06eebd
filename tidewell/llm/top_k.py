"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor).

Each dimension is a list of the candidates in sorted order. The lists are read in step from the end
that favours the query, which bounds every candidate's score from below and above. A query stops
once no outsider's upper bound reaches the k-th lower bound, and only then are its winners scored.

Candidates and queries are dealt into blocks, and a task searches one block of each. The queries of
a block share their passes over the lists, so that all their bounds are two matrix products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from tidewell.functions.columns import ColumnOrName
from tidewell.llm.arrays import slices
from tidewell.operators.versions import top_rows
from tidewell.session import prepare
from tidewell.storage.scratch import materialize_counted

BLOCK_ROWS = 4096

# The most bounds that a task holds at a time.
_MAX_BOUNDS = 2**21


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Each component x as the integer floor(scale * x); null if it is not finite or too large."""

    def whole(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, whole)


def search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The `k` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have `vec_id` and `vector`, a list of integers. The result has `query_id`, `rank`
    from 1, `vec_id` and `score`. Ties go to the smaller id, and a query never finds its own id.

    A row takes no part if its id or vector is null, a component is null, or its product with itself
    exceeds 64 bits. Shorter vectors, also empty ones, are padded with zeros. Of rows with one id,
    the greatest vector counts. Other columns are ignored, and an empty input gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare(queries.sparkSession)
    queries, query_blocks = _in_blocks(queries, "query_block", block_rows)
    candidates, candidate_blocks = _in_blocks(candidates, "candidate_block", block_rows)

    def tiles(rows: DataFrame, other_side: str, blocks: int):
        every_block = explode(sequence(lit(0), lit(blocks - 1)))
        return rows.withColumn(other_side, every_block).groupBy(
            "query_block", "candidate_block"
        )

    found = (
        tiles(queries, "candidate_block", candidate_blocks)
        .cogroup(tiles(candidates, "query_block", query_blocks))
        .applyInArrow(
            lambda asking, offered: _search_tile(asking, offered, k),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
    )
    best = top_rows(found, ["query_id"], [desc("score"), "vec_id"], k)
    return best.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def choose_best(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each query's `k` best rows of `vectors` in any order, and the depth at which it stopped."""
    size = len(vectors)
    # Scores are scaled so that a bonus for earlier rows breaks ties and nothing else.
    bonus = np.arange(size)[::-1]
    largest = (np.abs(queries, dtype=float) @ np.abs(vectors).max(axis=0)).max()
    exact = float if (largest + 1) * size < 2**53 else object
    # A negative weight reads its dimension from the other end, which is a list of its own.
    weights = np.hstack([queries, -queries]).clip(min=0).astype(exact) * size
    lists = np.hstack([vectors, -vectors])

    winners = np.empty((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth, at_least, at_most in _read_lists(lists, exact):
        waiting = np.flatnonzero(depths == 0)
        for part in slices(np.full(len(waiting), size), _MAX_BOUNDS):
            asking = waiting[part]
            lower = weights[asking] @ at_least.T + bonus
            upper = weights[asking] @ at_most.T + bonus
            can_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            is_settled = np.count_nonzero(can_qualify, axis=1) == k
            winners[asking[is_settled]] = np.nonzero(can_qualify[is_settled])[
                1
            ].reshape(-1, k)
            depths[asking[is_settled]] = depth
        if depths.all():
            break
    return winners, depths


def _read_lists(
    lists: np.ndarray, kind: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Read all columns in descending order, pausing to yield what is known of every entry.

    An entry that is still unread lies between its list's least value and the one read last.
    """
    rows = np.argsort(-lists, axis=0, kind="stable")
    values = np.take_along_axis(lists, rows, axis=0).astype(kind)
    size = len(lists)
    columns = np.arange(lists.shape[1])
    at_least = np.tile(values[-1], (size, 1))
    is_read = np.zeros(lists.shape, bool)
    # Skewed lists settle queries near their start, and even ones only near their end.
    pauses = {size // 16, size // 4, size - size // 16, size - size // 64, size} - {0}
    done = 0
    for depth in sorted(pauses):
        at_least[rows[done:depth], columns] = values[done:depth]
        is_read[rows[done:depth], columns] = True
        done = depth
        yield depth, at_least, np.where(is_read, at_least, values[depth - 1])


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    candidates = candidates.sort_by("vec_id")
    matrix = _padded(
        pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
    )
    asking = matrix[: len(queries)]
    vectors = matrix[len(queries) :]
    # One more is sought, as the query's own row may be among them.
    winners, _ = choose_best(asking, vectors, min(k + 1, len(vectors)))
    scores = np.column_stack(
        [(asking * vectors[rows]).sum(axis=1) for rows in winners.T]
    )
    query_ids = np.repeat(queries["vec_id"].to_numpy(), winners.shape[1])
    found_ids = candidates["vec_id"].to_numpy()[winners.ravel()]
    found = pa.table(
        {"query_id": query_ids, "vec_id": found_ids, "score": scores.ravel()}
    )
    return found.filter(query_ids != found_ids)


def _padded(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten()
    return matrix


def _in_blocks(rows: DataFrame, column: str, block_rows: int) -> tuple[DataFrame, int]:
    """The usable rows with the number of their block in `column`, and how many blocks there are."""
    vectors = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    square = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    usable = vectors.filter(isnotnull("vec_id") & (square < 0.999 * 2.0**63))
    once_each = usable.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    stored, size = materialize_counted(once_each)
    blocks = size // block_rows + 1
    return stored.withColumn(column, pmod(F.hash("vec_id"), lit(blocks))), blocks
