"""What a task does with one chunk of its rows, in Arrow and NumPy."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

_UNREACHED = 2**31 - 1
_SETS_PER_PRODUCT = 1024


def in_chunks(
    kernel: Callable[[pa.Table], pa.Table],
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Gather batches into chunks, and pass each chunk through `kernel` on its own."""
    chunk, size = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        size += batch.nbytes
        if size >= chunk_bytes:
            yield from kernel(pa.Table.from_batches(chunk)).to_batches()
            chunk, size = [], 0
    if chunk:
        yield from kernel(pa.Table.from_batches(chunk)).to_batches()


def first_of_each(keys: list[str], rows: pa.Table) -> pa.Table:
    """The first row of each key. Null is a value like any other."""
    numbered = rows.select(keys).append_column("_row", pa.array(np.arange(len(rows))))
    firsts = numbered.group_by(keys, use_threads=False).aggregate([("_row", "min")])
    return rows.take(firsts["_row_min"])


def find_leaders(edges: pa.Table) -> pa.Table:
    """For each node of the edges (`a`, `b`), the connected node of lowest rank, and that rank."""
    ends = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks).dictionary_encode()
    indices = ends.indices.to_numpy()
    ranks = np.empty(len(ends.dictionary), np.int64)
    ranks[indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    by_rank = np.argsort(ranks)
    nodes = ends.dictionary.take(by_rank)
    pairs = np.argsort(by_rank)[indices].reshape(2, -1)

    # Hook the higher root of each pair onto the lower and flatten the trees, until all agree.
    root = np.arange(len(nodes))
    while not np.array_equal(*root[pairs]):
        np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return pa.table(
        {"node": nodes, "leader": nodes.take(root), "rank": ranks[by_rank][root]}
    )


def shorten_distances(members: pa.Table) -> pa.Table:
    """The nodes that one `region` brings closer than was known, with their new distances.

    A row has a `link`, one of its nodes, and that node's known distance or null.
    """
    nodes_of = defaultdict(list)
    links_of = defaultdict(list)
    known = {}
    columns = members.select(["link", "node", "distance"]).to_pydict().values()
    for link, node, distance in zip(*columns, strict=True):
        nodes_of[link].append(node)
        links_of[node].append(link)
        known[node] = _UNREACHED if distance is None else distance

    shorter = {}
    waiting = sorted(
        (distance, node) for node, distance in known.items() if distance < _UNREACHED
    )
    while waiting:
        distance, node = heappop(waiting)
        for link in links_of.pop(node, ()):
            for other in nodes_of.pop(link, ()):
                if distance + 1 < known[other]:
                    known[other] = shorter[other] = distance + 1
                    heappush(waiting, (distance + 1, other))
    return pa.table(
        {
            "node": pa.array(list(shorter), members["node"].type),
            "distance": pa.array(shorter.values(), pa.int32()),
            "found_in": pa.repeat(members["region"][0], len(shorter)),
        }
    )


def compute_top_overlaps(limit: int, askers: pa.Table, offered: pa.Table) -> pa.Table:
    """For each asker, the `limit` offered rows with which it shares most weight, smaller ids first.

    Rows have an `id` and their `sets`, a list of (number, weight).
    """
    offered = offered.sort_by("id")
    sides = [rows["sets"].combine_chunks() for rows in (askers, offered)]
    (own, weights), (other, _) = (
        map(np.asarray, sets.flatten().flatten()) for sets in sides
    )
    own_rows, other_rows = (np.asarray(sets.value_parent_indices()) for sets in sides)
    shared, common = np.zeros((len(askers), len(offered))), np.intersect1d(own, other)
    for start in range(0, len(common), _SETS_PER_PRODUCT):
        numbers = common[start : start + _SETS_PER_PRODUCT]
        left, right = (np.zeros((size, len(numbers))) for size in shared.shape)
        here = np.isin(own, numbers)
        there = np.isin(other, numbers)
        left[own_rows[here], np.searchsorted(numbers, own[here])] = weights[here]
        right[other_rows[there], np.searchsorted(numbers, other[there])] = 1
        shared += left @ right.T
    best = np.argsort(-shared, axis=1, kind="stable")[:, :limit]
    rows = np.repeat(np.arange(len(askers)), best.shape[1])
    columns = best.ravel()
    weight = shared[rows, columns].astype(np.int64)
    found = {
        "id": askers["id"].take(rows),
        "other": offered["id"].take(columns),
        "weight": weight,
    }
    return pa.table(found).filter(weight > 0)
