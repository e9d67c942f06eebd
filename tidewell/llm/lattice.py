"""Subword segmentation lattice, sampled without replacement using Gumbel-perturbed A* search.

Adding Gumbel noise to every path's log-probability and taking the top k gives a sample without
replacement. The noise is sampled top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and
Welling, 2019): a hypothesis represents a set of paths, ranked by their maximum perturbed score.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewell.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix,
    sizes_to_offsets,
    run_offsets,
)

# Sentinel target node for an edge that ends a word.
_END = -1

# The multiplier of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)

# UTF-8 character length in bytes, indexed by leading byte; 1 for continuation bytes.
_CHARACTER_BYTES = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), "right"
).astype(np.int32)


class Vocabulary:
    """A vocabulary of subword pieces, stored as a byte-level trie.

    Args:
        pieces: Mapping from piece text to piece ID.
        scores: Log-weights indexed by piece ID.
        fallback: IDs used for unknown characters: a single unknown ID, or 256 byte-fallback IDs.
    """

    def __init__(
        self, pieces: Mapping[str, int], scores: np.ndarray, fallback: Sequence[int]
    ):
        self.scores = scores
        self.fallback = np.array(fallback, np.int32)
        self.is_joinable = np.zeros((256, 256), bool)
        self.is_joinable[:, 0x80:0xC0] = True
        transitions, terminals = {}, {}
        for text, piece_id in pieces.items():
            state, data = 0, text.encode()
            for byte in data:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminals[state] = piece_id
            for pair in pairwise(data):
                self.is_joinable[pair] = True
        self.steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.array(
            [terminals.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (indices into `starts`, byte size, piece IDs) for matches within `max_sizes`."""
        char_sizes = _CHARACTER_BYTES[data[starts]]
        is_known = np.zeros(len(starts), bool)
        active, states = np.arange(len(starts)), 0
        for size in count(1):
            states = self.steps.get_indexer(
                data[starts[active] + size - 1] + np.int64(256) * states
            )
            states += 1
            piece_ids = self.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            nodes = active[matched]
            is_known[nodes[char_sizes[nodes] == size]] = True
            yield nodes, size, piece_ids[matched]
            extendable = np.flatnonzero((states > 0) & (max_sizes[active] > size))
            active = active[extendable]
            states = states[extendable]
            if not len(active):
                break
        unknown = np.flatnonzero(~is_known)
        if len(self.fallback) == 256:
            yield unknown, 1, self.fallback[data[starts[unknown]]]
        else:
            yield unknown, char_sizes[unknown], self.fallback[0]


@dataclass(frozen=True)
class Sample:
    """A sampled segmentation with its log-probability and log inclusion probability."""

    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class _Hypothesis(NamedTuple):
    """The set of paths that start with the first `depth` edges of `path`, then `edge` if set.

    If `edge` is None, the set excludes `path` itself, and `to_come` holds the log-probability of
    each suffix of `path`. `cost` is the negated maximum perturbed score, `turn` is a tie-breaker,
    and `reached` is the log-probability of the shared prefix.
    """

    cost: float
    turn: int
    reached: float
    path: np.ndarray
    depth: int
    edge: int | None = None
    to_come: np.ndarray | None = None


class Lattice:
    """All segmentations of a batch of texts, as edges between byte positions in distinct words.

    A word is a span whose boundaries no piece can cross, so every path passes through both ends.
    An edge's `log_chance` is the log of its share of the total path weight from its source node,
    which makes the A* heuristic exact.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        data, self.text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.is_joinable.ravel()[
            data[:-1] * np.uint16(256) + data[1:]
        ]
        is_boundary[self.text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        data, offsets = flatten_bytes(words.dictionary)

        # Order nodes by the bytes remaining in their word, so edges point to earlier levels.
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        bytes_left = bytes_left[positions]
        position_to_node = np.zeros(len(data) + 1, np.int64)
        position_to_node[positions] = np.arange(len(data))
        self.word_starts = boundaries[:-1]
        self.word_nodes = position_to_node[offsets][words.indices.to_numpy()]

        self._lay_edges(
            list(vocabulary.matches(data, positions, bytes_left)), len(data)
        )
        self.target = position_to_node[positions[self.source] + self.size]
        self.target[self.size == bytes_left[self.source]] = _END
        self._weigh_edges(vocabulary.scores[self.piece], run_offsets(bytes_left))

    def sample(self, seeds: np.ndarray, k: int) -> Iterator[list[Sample]]:
        """Yield up to `k` distinct segmentations per text, determined by the text and its seed."""
        rollouts = [self._dive(mix(seeds + i)) for i in range(k)]
        for seed, (start, end) in zip(
            seeds.tolist(), pairwise(self.text_offsets), strict=True
        ):
            yield self._search(
                [rollout[start:end] for rollout in rollouts], Random(seed)
            )

    def _lay_edges(self, matches: list[tuple], n_nodes: int) -> None:
        """Build the CSR edge arrays, with each node's longest (and so most likely) edges first."""
        degrees = np.bincount(
            np.concatenate([nodes for nodes, *_ in matches]), minlength=n_nodes
        )
        self.first_edge = sizes_to_offsets(degrees)
        self.source = np.repeat(np.arange(n_nodes, dtype=np.int32), degrees)
        self.size, self.piece = np.empty((2, len(self.source)), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for nodes, size, piece_ids in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.size[edges], self.piece[edges] = size, piece_ids

    def _weigh_edges(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute each node's edge transition probabilities with the backward algorithm."""
        log_totals = np.zeros(len(self.first_edge))
        for start, end in pairwise(level_offsets):
            first_edges = self.first_edge[start:end]
            edges = slice(first_edges[0], self.first_edge[end])
            log_weights[edges] += log_totals[self.target[edges]]
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], first_edges - first_edges[0]
            )
        degrees = np.diff(self.first_edge)
        log_weights -= np.repeat(log_totals[:-1], degrees)
        self.log_chance = log_weights
        # Accumulate as integers so that rounding does not depend on the other words in the batch.
        cumulative = sizes_to_offsets((np.exp(log_weights) * 2**32).astype(np.int64))
        self.bound = cumulative[1:] - np.repeat(
            cumulative[self.first_edge[:-1]], degrees
        )
        self.bound[self.first_edge[1:] - 1] = 2**32

    def _dive(self, seeds: np.ndarray) -> np.ndarray:
        """Sample a path per text, vectorized over words. Return the edge at each byte, or -1."""
        word_counts = np.diff(np.searchsorted(self.word_starts, self.text_offsets))
        base_seeds = seeds - self.text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        rng_states = mix(
            np.repeat(base_seeds, word_counts)
            + self.word_starts.view(np.uint64) * GOLDEN_GAMMA
        )
        sampled_edges = np.full(self.text_offsets[-1], -1, np.int32)
        positions = self.word_starts
        nodes = self.word_nodes
        while len(nodes):
            draws = (rng_states >> 32).view(np.int64)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self.bound[edges] <= draws)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[self.bound[next_edges] <= draws[pending]]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != _END)
            positions = positions[active] + self.size[edges[active]]
            nodes = nodes[active]
            rng_states = rng_states[active] * _MULTIPLIER + GOLDEN_GAMMA
        return sampled_edges

    def _search(self, rollouts: list[np.ndarray], rng: Random) -> list[Sample]:
        """Run best-first search until there is one path per rollout or no paths remain."""
        counter, results = count(), []
        heap = [
            _Hypothesis(
                -_sample_gumbel(rng), next(counter), 0.0, np.empty(0, np.int64), 0
            )
        ]
        while heap and len(results) < len(rollouts):
            best = heapq.heappop(heap)
            if best.to_come is not None:
                best = self._branch(best, heap, counter, rng)
            # The argmax child is an ordinary categorical sample, so the search would follow one
            # random path to the end. The remaining paths are queued as a single hypothesis.
            prefix = best.path[: best.depth].tolist() + (
                [] if best.edge is None else [best.edge]
            )
            path = self._complete(prefix.copy(), rollouts[len(results)], rng)
            suffix_log_probs = np.zeros(len(path) + 1)
            self.log_chance.take(path)[::-1].cumsum(out=suffix_log_probs[-2::-1])
            results.append((self.piece.take(path), suffix_log_probs.item(0)))
            remaining_log_prob = best.reached + _log_complement(
                suffix_log_probs.item(len(prefix))
            )
            if remaining_log_prob > -math.inf:
                cost = _sample_truncated_gumbel_cost(best.cost, remaining_log_prob, rng)
                remainder = (
                    cost,
                    next(counter),
                    best.reached,
                    path,
                    len(prefix),
                    None,
                    suffix_log_probs,
                )
                heapq.heappush(heap, _Hypothesis(*remainder))
        # A path is included if its perturbed score exceeds that of the best unsampled path.
        cutoff_cost = heap[0].cost if heap else math.inf
        return [
            Sample(ids, log_prob, _gumbel_log_survival(log_prob + cutoff_cost))
            for ids, log_prob in results
        ]

    def _branch(
        self, parent: _Hypothesis, heap: list, counter: Iterator[int], rng: Random
    ) -> _Hypothesis:
        """Expand a hypothesis along its path until the argmax child diverges from that path.

        At each node, the argmax child is sampled in proportion to its probability mass. Its
        siblings are pushed onto the heap with Gumbel scores truncated at the argmax child's score.
        """
        cost, _, prefix_log_prob, path, depth, _, suffix_log_probs = parent
        while True:
            path_edge = path.item(depth)
            node = self.source.item(path_edge)
            edges = range(self.first_edge.item(node), self.first_edge.item(node + 1))
            if len(edges) > 1:
                log_probs = self.log_chance[edges.start : edges.stop].tolist()
                weights = [math.exp(log_prob) for log_prob in log_probs]
                weights[path_edge - edges.start] *= -math.expm1(
                    suffix_log_probs.item(depth + 1)
                )
                (argmax_edge,) = rng.choices(edges, weights)
                for edge, log_prob, weight in zip(
                    edges, log_probs, weights, strict=True
                ):
                    if edge != argmax_edge and weight > 0:
                        priority = _sample_truncated_gumbel_cost(
                            cost, prefix_log_prob + math.log(weight), rng
                        ), next(counter)
                        branch = (
                            (depth + 1, None, suffix_log_probs)
                            if edge == path_edge
                            else (depth, edge)
                        )
                        heapq.heappush(
                            heap,
                            _Hypothesis(
                                *priority, prefix_log_prob + log_prob, path, *branch
                            ),
                        )
                prefix_log_prob += self.log_chance.item(argmax_edge)
                if argmax_edge != path_edge:
                    return _Hypothesis(
                        cost, next(counter), prefix_log_prob, path, depth, argmax_edge
                    )
            depth += 1

    def _complete(
        self, edges: list[int], rollout: np.ndarray, rng: Random
    ) -> np.ndarray:
        """Extend `edges` to a full path: sample the rest of the word, then follow `rollout`."""
        while edges and (node := self.target.item(edges[-1])) != _END:
            edge = self.first_edge.item(node)
            draw = rng.getrandbits(32)
            while self.bound.item(edge) <= draw:
                edge += 1
            edges.append(edge)
        suffix = rollout[sum(map(self.size.item, edges)) :]
        return np.concatenate([np.array(edges, np.int64), suffix.compress(suffix >= 0)])


def _sample_gumbel(rng: Random) -> float:
    return -math.log(-math.log(rng.random() or 0.5))


def _sample_truncated_gumbel_cost(
    min_cost: float, log_prob: float, rng: Random
) -> float:
    """Sample a negated Gumbel(`log_prob`) variable, conditioned on exceeding `min_cost`."""
    gap = -log_prob - _sample_gumbel(rng) - min_cost
    return min_cost + (gap if gap > 40 else math.log1p(math.exp(gap)))


def _log_complement(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob)) if log_prob < 0 else -math.inf


def _gumbel_log_survival(location: float) -> float:
    """Return the log-probability that a Gumbel(`location`) variable is greater than zero."""
    return location if location < -30 else _log_complement(-math.exp(min(location, 30)))
