"""Iterative graph algorithms. Intermediate results are materialized to make executor loss cheap."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tidewell.operators.chunks import map_chunks
from tidewell.operators.frames import union_all
from tidewell.operators.kernels import find_leaders, shorten_distances
from tidewell.operators.ordered import with_row_number
from tidewell.storage.scratch import materialize, materialize_with_count, release

# Approximate number of a node's outgoing edges per join shard.
SHARD_SIZE = 200_000

# Iterations per query plan. Higher values save writes; lower values keep plans small.
ITERATIONS_PER_WRITE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with an arbitrary node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    lowest-ranked node known to be connected to it, with ranks assigned at random. The edges between
    merged nodes form the next, smaller graph. Long paths take a logarithmic number of iterations.
    """
    return _contract_graph(edges).select("node", col("leaders")[0].alias("component"))


def shortest_distances(
    links: DataFrame, sources: DataFrame, region_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the shortest `distance` from `sources` to each reachable `node`, with no depth limit.

    `links` has the columns `link` and `node`. A link is a hyperedge from one input row: its nodes
    are one hop apart and are never expanded into pairs. Reachable links are partitioned into
    regions of `region_size` neighbouring links. Each task searches a whole region, and each
    iteration visits only regions where the previous one reduced a boundary node's distance.
    """
    distances = frontier = materialize(sources.select("node", lit(0).alias("distance")))
    members = _reachable_regions(links, distances, region_size)
    node_regions = materialize(members.select("node", "region").distinct())
    frontier = frontier.withColumn("found_in", lit(-1))
    while True:
        boundary_nodes = node_regions.join(frontier, "node").filter(
            col("region") != col("found_in")
        )
        active_regions, active_count = materialize_with_count(
            boundary_nodes.select("region").distinct()
        )
        if not active_count:
            release(members, node_regions, active_regions)
            return distances.select("node", "distance")
        updates = (
            members.join(active_regions, "region", "left_semi")
            .join(distances.select("node", "distance"), "node", "left")
            .groupBy("region")
            .applyInArrow(
                shorten_distances,
                frontier.select("node", "distance", "found_in").schema,
            )
        )
        shortest = F.min(struct("distance", "found_in")).alias("best")
        merged = (
            union_all([distances.drop("found_in"), updates])
            .groupBy("node")
            .agg(shortest)
        )
        previous_distances = distances
        distances = materialize(merged.select("node", "best.*"))
        frontier = distances.filter(isnotnull("found_in"))
        release(previous_distances, active_regions)


def propagate(
    nodes: DataFrame, edges: DataFrame, iterations: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Iterate `value = base + sum(weight * value of source)` synchronously over all nodes.

    `nodes` has `node`, `base` and the initial `value`; `edges` has `source`, `target` and
    `weight`. The result has `node` and `value`. To avoid skew, the edges of a high-degree source
    are salted into shards, and its value is replicated to each shard.
    """
    # Store each node's base on a self-loop, so an iteration needs only one join and one sum.
    self_loops = nodes.select("node", "node", "base", "value").toDF(
        "source", "target", "base", "value"
    )
    terms, term_count = materialize_with_count(
        union_all([edges, self_loops]).fillna(0.0, ["weight", "base"])
    )
    values = terms.filter(isnotnull("value")).select("source", "value")
    terms, join_keys = terms.drop("value"), ["source"]

    hot_sources = (
        _find_hot_sources(terms, shard_size) if term_count > shard_size else None
    )
    if hot_sources is not None:
        terms = materialize(
            _assign_shards(terms, hot_sources, pmod(xxhash64("target"), "shards"))
        )
        join_keys.append("shard")

    all_shards = explode(sequence(lit(0), col("shards") - 1))
    new_value = F.sum(col("base") + col("weight") * col("value")).alias("value")
    checkpoints = []
    for iteration in range(1, iterations + 1):
        if hot_sources is not None:
            values = _assign_shards(values, hot_sources, all_shards)
        # A hash join lets iterations in the same query reuse the shuffled edges without sorting.
        contributions = terms.join(values.hint("shuffle_hash"), join_keys)
        values = contributions.groupBy("target").agg(new_value).toDF("source", "value")
        if iteration % ITERATIONS_PER_WRITE == 0 and iteration < iterations:
            values = materialize(values)
            release(*checkpoints)
            checkpoints = [values]
    return values.toDF("node", "value")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `leaders` it was merged into, most recent first."""
    leader_mappings, checkpoints = [], []
    for seed in count():
        leaders = materialize(_find_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges, edge_count = materialize_with_count(
            edges.join(leaders.toDF("a", "new_a"), "a")
            .join(leaders.toDF("b", "new_b"), "b")
            .filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        release(*checkpoints)
        checkpoints = [edges]
        if not edge_count:
            break
    release(*checkpoints)
    last_checkpoint = leader_mappings.pop()
    leader_paths = last_checkpoint.select("node", array("leader").alias("leaders"))
    for leaders in reversed(leader_mappings):
        joined = leaders.join(leader_paths.toDF("leader", "later"), "leader", "left")
        path = array_append(coalesce("later", array()), col("leader"))
        leader_paths = materialize(joined.select("node", path.alias("leaders")))
        release(last_checkpoint, leaders)
        last_checkpoint = leader_paths
    return leader_paths


def _reachable_regions(
    links: DataFrame, sources: DataFrame, region_size: int
) -> DataFrame:
    """Filter `links` to the sources' connected components and assign each link a `region`.

    Nodes that merge early are close in the graph, so sorting by their leaders keeps neighbours
    in the same region.
    """
    anchors, link_count = materialize_with_count(
        links.groupBy("link").agg(F.min("node").alias("anchor"))
    )
    edges = materialize(
        links.join(anchors, "link").select("anchor", "node").toDF("a", "b")
    )
    leader_paths = _contract_graph(edges.coalesce(link_count // region_size + 1))
    leader_paths = leader_paths.withColumn("component", col("leaders")[0])
    source_components = (
        leader_paths.join(sources, "node").select("component").distinct()
    )
    reachable_nodes = leader_paths.join(
        materialize(source_components), "component", "left_semi"
    )
    reachable_links = anchors.join(
        reachable_nodes.withColumnRenamed("node", "anchor"), "anchor"
    )
    numbered = with_row_number(
        reachable_links.select("link", "leaders"), ["leaders", "link"], "place"
    )
    region = floor(col("place") / region_size).cast("int").alias("region")
    members = materialize(links.join(numbered.select("link", region), "link"))
    release(anchors, edges)
    return members


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's `leader`: the lowest-ranked node connected to it within any edge chunk."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    candidates = map_chunks(
        ranked, find_leaders, f"node {node_type}, leader {node_type}, rank BIGINT"
    )
    min_rank_leader = min_by("leader", struct("rank", "leader"))
    return candidates.groupBy("node").agg(min_rank_leader.alias("leader"))


def _find_hot_sources(edges: DataFrame, shard_size: int) -> DataFrame | None:
    """Return the sources whose edges need multiple `shards`, or None if there are none."""
    shard_counts = edges.groupBy("source").agg(
        ceil(F.count("*") / shard_size).alias("shards")
    )
    hot_sources, hot_count = materialize_with_count(
        shard_counts.filter(col("shards") > 1)
    )
    return hot_sources if hot_count else None


def _assign_shards(
    df: DataFrame, hot_sources: DataFrame, shard_expr: Column
) -> DataFrame:
    """Add a `shard` column from `shard_expr`, which can refer to the source's `shards` count."""
    with_shard_counts = df.join(hot_sources, "source", "left").fillna({"shards": 1})
    return with_shard_counts.withColumn("shard", shard_expr).drop("shards")
