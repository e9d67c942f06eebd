"""Tests comparing the operators with brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, when

from tests.support import at, largest_partition_share, collect_sorted_rows
from tidewell.operators import chunks, graphs, ordered, temporal, versions
from tidewell.operators.frames import from_rows
from tidewell.operators.intervals import best_covering_interval
from tidewell.operators.lookups import lookup_join
from tidewell.operators.overlaps import top_overlaps

KEYS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["spark", "wide_spark"])
def any_spark(request):
    """Parametrize over Spark sessions that process small inputs in one task or in many."""
    return request.getfixturevalue(request.param)


def random_timestamp(rng):
    return (
        None
        if rng.random() < 0.05
        else at("03-09") + timedelta(minutes=rng.randrange(200))
    )


def bfs_distances(neighbours, sources) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_running_aggregates_match_brute_force(any_spark, rng):
    rows = [
        (rng.choice(KEYS), i, rng.choice([None] * 30 + [-3, 1, 8])) for i in range(400)
    ]
    result = ordered.with_running(
        from_rows(any_spark, rows, "key STRING, no INT, value INT"),
        ["key"],
        ["no"],
        total=ordered.sum_before("value"),
        highest=ordered.max_before("value"),
        lowest=ordered.min_before("value"),
        last=ordered.last_before("value"),
        next=ordered.first_after("value"),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        group = [
            (i, value) for key, i, value in rows if key == row.key and value is not None
        ]
        preceding = [value for i, value in group if i < row.no]
        following = [value for i, value in group if i > row.no]
        assert row.total == sum(preceding)
        assert (row.lowest, row.highest) == (
            min(preceding, default=None),
            max(preceding, default=None),
        )
        assert (row.last, row.next) == ([None, *preceding][-1], [*following, None][0])


def test_global_row_numbering_is_distributed_across_partitions(wide_spark):
    numbered = ordered.with_row_number(wide_spark.range(20_000), ["id"], "no")
    assert numbered.filter(col("no") != col("id") + 1).isEmpty()
    assert largest_partition_share(numbered) < 0.25


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_are_consecutive_with_nulls_and_duplicates(any_spark, rng, size):
    values = [rng.choice([None, 7, 7, rng.randrange(500)]) for _ in range(size)]
    df = from_rows(any_spark, [(value,) for value in values], "value INT")
    numbered = ordered.with_row_number(df, [asc_nulls_last("value")], "no")
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert collect_sorted_rows(numbered) == list(enumerate(sorted_values, start=1))


def test_as_of_join_and_flag_followed_match_brute_force(wide_spark, rng):
    probes = [(i, rng.choice(KEYS), random_timestamp(rng)) for i in range(300)]
    facts = {(rng.choice(KEYS), random_timestamp(rng)) for _ in range(80)}
    inputs = (
        from_rows(wide_spark, probes, "no INT, key STRING, time TIMESTAMP_NTZ"),
        from_rows(wide_spark, facts, "key STRING, time TIMESTAMP_NTZ"),
        ["key"],
        "time",
    )
    lookahead = timedelta(minutes=4)

    expected_matches, expected_flags = [], []
    for i, key, time in probes:
        fact_times = [
            ts for fact_key, ts in facts if key and time and ts and fact_key == key
        ]
        expected_matches.append(
            (i, max((ts for ts in fact_times if ts <= time), default=None))
        )
        expected_flags.append(
            (i, any(time <= ts < time + lookahead for ts in fact_times))
        )
    assert (
        collect_sorted_rows(temporal.join_as_of(*inputs), "no", "match.time")
        == expected_matches
    )
    assert (
        collect_sorted_rows(
            temporal.flag_followed(*inputs, lookahead), "no", "is_followed"
        )
        == expected_flags
    )


def test_as_of_join_avoids_skew_when_probes_share_key_and_time(wide_spark):
    probes = wide_spark.range(20_000).withColumns({"key": lit(1), "time": lit(5)})
    facts = from_rows(wide_spark, [(1, 5), (1, 6)], "key INT, time INT")
    result = temporal.join_as_of(probes, facts, ["key"], "time")
    assert collect_sorted_rows(result.groupBy("match.time").count()) == [(5, 20_000)]
    assert largest_partition_share(result) < 0.25


def test_covering_interval_matches_brute_force(wide_spark, rng):
    points = [
        (i, rng.choice([*KEYS, "unknown"]), random_timestamp(rng)) for i in range(300)
    ]
    intervals = []
    for choice in range(60):
        start = random_timestamp(rng)
        end = start and start + timedelta(minutes=rng.choice([-5, 0, 0, 1, 3, 10, 40]))
        intervals.append((rng.choice(KEYS), start, end, choice))
    result = best_covering_interval(
        from_rows(wide_spark, points, "no INT, key STRING, time TIMESTAMP_NTZ"),
        from_rows(
            wide_spark,
            intervals,
            "key STRING, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, choice INT",
        ),
        "key",
        "no",
    )

    def get_expected_choice(key, time):
        candidates = [
            row for row in intervals if key and time and row[0] == key and row[1]
        ]
        return min(
            (choice for _, low, high, choice in candidates if low <= time <= high),
            default=None,
        )

    assert collect_sorted_rows(result, "no", "choice") == [
        (i, get_expected_choice(key, time)) for i, key, time in points
    ]


def test_upserts_resolve_conflicts_by_version_then_part_order(spark):
    part_rows = [
        [(1, 5, "a"), (2, 5, "a"), (None, 5, "a")],
        [(1, 4, "b")],
        [(None, 5, "c")],
    ]
    parts = [
        from_rows(spark, rows, "key INT, version INT, part STRING")
        for rows in part_rows
    ]
    by_part = versions.apply_upserts(parts, ["key"])
    by_version = versions.apply_upserts(parts, ["key"], ["version"])
    assert collect_sorted_rows(by_part, "key", "part") == [
        (None, "c"),
        (1, "b"),
        (2, "a"),
    ]
    assert collect_sorted_rows(by_version, "key", "part") == [
        (None, "c"),
        (1, "a"),
        (2, "a"),
    ]


def test_chunk_deduplication_keeps_one_row_per_key_per_chunk(spark, monkeypatch):
    key = when(col("id") % 2 == 0, col("id"))
    df = spark.range(0, 60_000, numPartitions=2).withColumn("key", key)
    assert chunks.deduplicate_within_chunks(df, ["key"]).count() == 30_000 + 2

    # Arrow batches have 10,000 rows.
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 1)
    assert chunks.deduplicate_within_chunks(df, ["key"]).count() == 30_000 + 6


def test_connected_components_on_chain_star_and_random_graphs(wide_spark, rng):
    edges = [(i, i + 1) for i in range(500)] + [(1000, i) for i in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    rng.shuffle(edges)
    neighbours = defaultdict(set)
    components = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    result = graphs.connected_components(from_rows(wide_spark, edges, "a INT, b INT"))
    for node, component in result.collect():
        components[component].add(node)
    assert sum(map(len, components.values())) == len(neighbours)
    for component, nodes in components.items():
        assert nodes == bfs_distances(neighbours, [component]).keys()


def test_distances_match_breadth_first_search(any_spark, rng):
    groups = [rng.sample(range(150), rng.randint(2, 3)) for _ in range(80)]
    groups += [[i, i + 1] for i in range(149, 158)] + [[0, 149], [900, 901]]
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    links = [(link, node) for link, group in enumerate(groups) for node in group]

    result = graphs.shortest_distances(
        from_rows(any_spark, links, "link INT, node INT"),
        from_rows(any_spark, [[0], [1]], "node INT"),
    )
    assert dict(result.collect()) == bfs_distances(neighbours, [0, 1])


def test_distances_have_no_depth_limit(spark):
    links = [(i, i + offset) for i in range(3000) for offset in (0, 1)]
    result = graphs.shortest_distances(
        from_rows(spark, links, "link INT, node INT"),
        from_rows(spark, [[0]], "node INT"),
    )
    assert collect_sorted_rows(result) == [(i, i) for i in range(3001)]


@pytest.mark.parametrize("shard_size", [graphs.SHARD_SIZE, 8], ids=["plain", "salted"])
def test_propagation_matches_matrix_products(spark, shard_size):
    generator = np.random.default_rng(7)
    weights = generator.random((30, 30)) * (generator.random((30, 30)) < 0.1)
    weights[0] = 0.05
    base, value = generator.random((2, 30))
    nodes = [(i, base[i], value[i]) for i in range(30)]
    edges = [
        (source, target, weights[source, target])
        for source, target in np.argwhere(weights)
    ]

    result = graphs.propagate(
        from_rows(spark, nodes, "node BIGINT, base DOUBLE, value DOUBLE"),
        from_rows(spark, edges, "source BIGINT, target BIGINT, weight DOUBLE"),
        iterations=6,
        shard_size=shard_size,
    )
    for _ in range(6):
        value = base + value @ weights
    assert [actual for _, actual in collect_sorted_rows(result)] == pytest.approx(value)


def test_deep_chain_is_searched_by_region_excluding_unreachable_nodes(
    wide_spark, rng, monkeypatch
):
    chain = rng.sample(range(600), 600)
    groups = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(1000, 3000), 2) for _ in range(5000)),
    ]
    links = [(link, node) for link, group in enumerate(groups) for node in group]
    searched_rows = []
    original_reachable_regions = graphs._reachable_regions

    def spy_reachable_regions(*args):
        members = original_reachable_regions(*args)
        searched_rows.extend(members.collect())
        return members

    monkeypatch.setattr(graphs, "_reachable_regions", spy_reachable_regions)
    result = graphs.shortest_distances(
        from_rows(wide_spark, links, "link INT, node INT"),
        from_rows(wide_spark, [chain[:1]], "node INT"),
        region_size=250,
    )
    assert dict(result.collect()) == {
        node: distance for distance, node in enumerate(chain)
    }
    assert {row.node for row in searched_rows} == set(chain)
    assert len({row.region for row in searched_rows}) == 3


def test_chunked_top_overlaps_match_brute_force(wide_spark, rng):
    weights = {set_id: rng.randint(1, 3) for set_id in range(9)}
    items = {
        i: sorted(rng.sample(list(weights.items()), rng.randint(1, 5)))
        for i in range(150)
    }
    items |= dict.fromkeys(range(150, 170), items[0]) | {170: [(99, 1)]}
    expected = []
    for item_id, item_sets in items.items():
        overlaps = [
            (-sum(w for _, w in set(item_sets) & set(sets)), other_id)
            for other_id, sets in items.items()
        ]
        expected += [
            (item_id, other_id, -cost)
            for cost, other_id in sorted(overlaps)[:4]
            if cost
        ]

    items_df = from_rows(
        wide_spark, items.items(), "id INT, sets ARRAY<STRUCT<n INT, w INT>>"
    )
    assert collect_sorted_rows(top_overlaps(items_df, 4, piece_rows=32)) == sorted(
        expected
    )


def test_lookup_join_distributes_hot_key_without_aqe_skew_handling(wide_spark):
    key = when(col("id") % 3 > 0, col("id") % 1000).otherwise(7)
    df = wide_spark.range(30_000).withColumn("key", key)
    lookup_df = wide_spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = lookup_join(df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    assert largest_partition_share(joined) < 0.18


def test_lookup_join_keeps_identical_rows_distributed(wide_spark):
    df = wide_spark.range(0, 6400, numPartitions=64).selectExpr(
        "7L AS key", "map(1, 2) AS tags"
    )
    lookup_df = wide_spark.range(10).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], spread=spark_partition_id())
    assert collect_sorted_rows(joined, "key", "value") == [(7, -7)] * 6400
    assert largest_partition_share(joined) < 0.25
    assert lookup_join(
        df.filter("key < 0"), lookup_df, ["key"], spread=lit(0)
    ).isEmpty()


def test_lookup_join_matches_hot_key_of_narrower_type(wide_spark):
    df = wide_spark.range(1000).withColumn("key", lit(7))
    lookup_df = from_rows(
        wide_spark, [(7, "small"), (2**40, "large")], "key BIGINT, value STRING"
    )
    assert (
        collect_sorted_rows(lookup_join(df, lookup_df, ["key"]), "value")
        == [("small",)] * 1000
    )
