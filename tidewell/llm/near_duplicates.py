"""Near-duplicate detection using word shingles and SetSketch locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest are candidates if a band of
their sketch registers matches, which puts them in the same LSH *bucket*. Candidate pairs are
filtered by estimated Jaccard similarity, then verified against their full shingle sets.

The pairs in a bucket are never enumerated. Candidates are partitioned into *blocks* of bounded
size, co-locating bucket members where they fit. A block indexes its own documents (*hosts*, the
build side) and is probed by documents replicated from other blocks (*visitors*, the probe side).
It emits only edges that merge two of its components. Matching runs in two passes:

1. Each block matches its own documents. One representative (`scout`) of each large bucket probes
   every block the bucket spans, which connects a large near-duplicate cluster in linear time.
2. If a bucket still spans multiple blocks and components, the documents outside its largest
   component probe the other blocks, unless they have too many exclusive shingles to reach the
   threshold. This covers every remaining candidate pair that could affect the result.

Set hashes, buckets and components can be arbitrarily skewed, so joins on these keys are salted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidewell.llm import set_sketch
from tidewell.llm.arrays import (
    to_list_array,
    distinct,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tidewell.llm.corpus import (
    select_id_and_text,
    map_text_batches,
    slice_texts,
    exclude_ids,
)
from tidewell.llm.words import Words
from tidewell.operators.graphs import connected_components
from tidewell.operators.lookups import lookup_join
from tidewell.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
    release,
)

BLOCK_SHINGLES = 500_000

_LARGE_BUCKET_THRESHOLD = 32
_PARTS_PER_BLOCK = 4
_VISITORS_PER_WAVE = 4096
_LINKS_PER_TASK = 1_000_000


def find_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Each document is represented as a set of shingles of `shingle_words` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents match if their
    Jaccard similarity is at least `threshold`. `component_id` is the smallest ID in the connected
    component, and that document is kept. There are no false positives. The false negative rate is
    below one in a million at the threshold, and much lower for more similar pairs.

    Texts are never truncated. Rows with no words, a null text or a null ID match nothing and are
    kept. Rows that share an ID each produce an output row, and their matches may be connected
    through that ID. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0, and not above 1.")
    rule = _Similarity(Fraction(threshold).limit_denominator(10**6), shingle_words)
    return materialize_result(
        _group, select_id_and_text(documents), rule, block_shingles
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the documents kept by `find_duplicate_groups`, with all columns and no repeats."""
    groups = find_duplicate_groups(documents, threshold)
    kept_counts = groups.groupBy("doc_id").agg(count_if("kept").alias("n_kept"))
    kept_counts, (max_kept,) = materialize_with_metrics(
        kept_counts.where("n_kept != 1"), most=F.max("n_kept")
    )
    retained_docs = exclude_ids(documents, kept_counts.where("n_kept = 0"))
    release(groups, kept_counts)
    return (
        retained_docs.dropDuplicates(["doc_id", "text"]) if max_kept else retained_docs
    )


def _group(texts: DataFrame, rule: "_Similarity", block_shingles: int) -> DataFrame:
    schema = "doc_id BIGINT, n_shingles BIGINT, set_hash BINARY, buckets ARRAY<BIGINT>"
    signatures = materialize(map_text_batches(texts, rule.summarise, schema))
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    distinct_sets = materialize(
        signatures.where(is_eligible)
        .groupBy("set_hash", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    unassigned_members = _get_bucket_members(distinct_sets)
    doc_blocks = _place(unassigned_members, block_shingles)
    members = materialize(unassigned_members.join(doc_blocks, "doc_id"))
    release(unassigned_members)
    candidates = materialize(texts.join(doc_blocks, "doc_id", "left_semi"))

    edges = _link(_build_initial_assignments(members, doc_blocks), candidates, rule)
    components = _find_connected_components(edges)
    remaining_assignments = _build_remaining_assignments(
        members, components, candidates, rule
    )
    if remaining_assignments is not None:
        additional_edges = _link(remaining_assignments, candidates, rule)
        components = _find_connected_components(
            components.toDF("a", "b").union(additional_edges)
        )

    set_components = distinct_sets.join(components, "doc_id", "left").select(
        "set_hash", coalesce("component", "doc_id").alias("component")
    )
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return lookup_join(
        signatures.drop("buckets"), set_components, ["set_hash"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _get_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return non-singleton bucket members with `leader` (min ID) and, if large, `scout`."""
    memberships = distinct_sets.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    representative = min_by("doc_id", xxhash64("doc_id", "bucket"))
    bucket_stats = memberships.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("leader"),
        when(count("*") >= _LARGE_BUCKET_THRESHOLD, representative).alias("scout"),
    )
    shared_buckets = materialize(bucket_stats.where("size > 1").drop("size"))
    return materialize(lookup_join(memberships, shared_buckets, ["bucket"]))


def _place(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each candidate a `block` by hashing its smallest `leader`, salting skewed keys."""
    weight = (F.max("n_shingles") + set_sketch.NUM_REGISTERS).alias("weight")
    partition_keys = materialize(
        members.groupBy("doc_id").agg(F.min("leader").alias("home"), weight)
    )
    key_weights = partition_keys.groupBy("home").agg(F.sum("weight").alias("crowd"))
    key_weights, (total_weight,) = materialize_with_metrics(
        key_weights, total=zeroifnull(F.sum("crowd"))
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    n_blocks = lit(max(total_weight // block_shingles + 1, parallelism))
    # Several salted keys can hash to the same block, so size each to a fraction of a block.
    n_salts = ceil(col("crowd") * _PARTS_PER_BLOCK / block_shingles)
    salt = pmod(xxhash64("doc_id"), n_salts)
    block = pmod(pmod(xxhash64("home"), n_blocks) + salt, n_blocks)
    return materialize(
        lookup_join(partition_keys, key_weights, ["home"]).select(
            "doc_id", block.alias("block")
        )
    )


def _build_initial_assignments(members: DataFrame, doc_blocks: DataFrame) -> DataFrame:
    """Assign candidates to their own blocks, and representatives to probe their bucket's blocks."""
    representatives = members.where(isnotnull("scout")).select(
        "scout", "block", lit(True)
    )
    return (
        doc_blocks.withColumn("is_visitor", lit(False))
        .union(representatives)
        .groupBy("doc_id", "block")
        .agg(F.min("is_visitor").alias("is_visitor"))
        .withColumn("component", col("doc_id"))
    )


def _build_remaining_assignments(
    members: DataFrame, components: DataFrame, texts: DataFrame, rule: "_Similarity"
) -> DataFrame | None:
    """Build block assignments covering any same-bucket pairs not yet compared or connected."""
    members = materialize(
        members.drop("leader", "scout")
        .join(components, "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.min("n_shingles").alias("smallest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", struct("size", "component")).alias("largest"),
        ((count("*") > 1) & (F.min("first") < F.max("last"))).alias("is_open"),
        F.min("smallest").alias("smallest"),
    )
    unresolved_buckets, n_unresolved = materialize_with_count(
        bucket_stats.where("is_open")
    )
    if not n_unresolved:
        return None
    members = materialize(lookup_join(members, unresolved_buckets, ["bucket"]))
    max_overlap = col("n_shingles") - zeroifnull("n_private")
    build_docs = materialize(
        members.join(_count_exclusive_shingles(texts, members, rule), "doc_id", "left")
        .where(
            rule.holds(
                max_overlap, col("n_shingles") + greatest("smallest", max_overlap)
            )
        )
        .withColumn("stays", col("component") == col("largest"))
    )
    target_blocks = build_docs.groupBy("bucket", col("block").alias("stop")).agg(
        F.max("stays").alias("waits")
    )
    # If both documents are outside the largest component, only the one in the later block probes.
    should_probe = (col("stop") < col("block")) | (
        col("waits") & (col("stop") > col("block"))
    )
    probe_docs = (
        build_docs.where(~col("stays"))
        .join(materialize(target_blocks), "bucket")
        .where(should_probe)
    )
    return (
        build_docs.select(
            "doc_id", "component", "block", lit(False).alias("is_visitor")
        )
        .union(probe_docs.select("doc_id", "component", "stop", lit(True)))
        .distinct()
    )


def _count_exclusive_shingles(
    texts: DataFrame, members: DataFrame, rule: "_Similarity"
) -> DataFrame:
    """Count each member's shingles that occur in no other member, skipping non-unique IDs."""
    member_texts = texts.join(members.select("doc_id").distinct(), "doc_id")
    return (
        map_text_batches(
            member_texts, rule.list_shingles, "doc_id BIGINT, shingle BIGINT"
        )
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
        .join(texts.groupBy("doc_id").count().where("count = 1"), "doc_id", "left_semi")
    )


def _link(visits: DataFrame, texts: DataFrame, rule: "_Similarity") -> DataFrame:
    """Return verified edges (`a`, `b`), indexing one block at a time and streaming its probes."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe), keyed_slices in groupby(
            _iter_keyed_slices(batches), itemgetter(0)
        ):
            slices = (batch for _, batch in keyed_slices)
            if is_probe:
                edges = [
                    edge for batch in slices for edge in block.link_visitors(batch)
                ]
            else:
                block = _Block(list(slices), rule)
                edges = list(block.link_hosts())
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    partitioned_docs = (
        _split_skewed_blocks(materialize(visits))
        .join(texts, "doc_id")
        .repartition("block")
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("block", "is_visitor", "doc_id")
    return sorted_docs.mapInArrow(match_blocks, "a BIGINT, b BIGINT")


def _split_skewed_blocks(visits: DataFrame) -> DataFrame:
    """Replicate the build side of skewed blocks and salt their probe rows across the replicas."""
    n_replicas = floor(count_if("is_visitor") / _VISITORS_PER_WAVE) + 1
    replica_counts = materialize(
        visits.groupBy("block").agg(n_replicas.alias("n_waves"))
    )
    probe_salt = array(pmod(F.hash("doc_id"), "n_waves"))
    all_salts = sequence(lit(0), col("n_waves") - 1)
    return (
        visits.join(replica_counts, "block")
        .withColumn(
            "wave", explode(when(col("is_visitor"), probe_salt).otherwise(all_salts))
        )
        .withColumn("block", shiftleft("wave", 40) + col("block"))
        .select(visits.columns)
    )


def _iter_keyed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        blocks = np.asarray(batch["block"])
        is_probe = np.asarray(batch["is_visitor"])
        for start, end in pairwise(run_offsets(blocks, is_probe)):
            for row_slice in slice_texts(batch["text"][start:end]):
                yield (blocks[start], is_probe[start]), batch[start:end][row_slice]


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in `edges` with `component`, the smallest ID it is connected to."""
    edges, n_edges = materialize_with_count(edges)
    nodes = connected_components(edges.coalesce(n_edges // _LINKS_PER_TASK + 1))
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labeled_nodes = lookup_join(nodes, min_ids, ["component"]).select(
        "node", "smallest"
    )
    return materialize(labeled_nodes.toDF("doc_id", "component"))


@dataclass(frozen=True)
class _Similarity:
    """The shingling scheme and Jaccard similarity threshold that define near duplicates."""

    threshold: Fraction
    shingle_words: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.between_spaces(pc.ascii_lower(texts))
        return [distinct(shingles) for shingles in words.shingles(self.shingle_words)]

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        return set_sketch.compute_band_keys(
            sketches, set_sketch.choose_band_width(float(self.threshold))
        )

    def holds(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def list_shingles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = self.sets(batch["text"])
        ids = batch["doc_id"].take(
            parent_indices([len(shingles) for shingles in shingle_sets])
        )
        return pa.record_batch(
            {"doc_id": ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )

    def summarise(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = self.sets(batch["text"])
        buckets = self.buckets(set_sketch.compute_sketches(shingle_sets))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * buckets.shape[1]
                ),
            }
        )


class _Block:
    """In-memory index of a block's build-side documents. `groups` tracks their components."""

    def __init__(self, batches: list[pa.RecordBatch], rule: _Similarity):
        table = pa.Table.from_batches(batches)
        sets_by_batch = [rule.sets(batch["text"]) for batch in batches]
        self.rule = rule
        self.ids = table["doc_id"].to_numpy()
        self.groups = table["component"].to_numpy().copy()
        self.sketches = np.concatenate(
            [set_sketch.compute_sketches(sets) for sets in sets_by_batch]
        )
        self.buckets = rule.buckets(self.sketches)
        self.sizes = np.array(
            [len(shingles) for sets in sets_by_batch for shingles in sets]
        )
        self.offsets = sizes_to_offsets(self.sizes)
        self.codes, unique_shingles = pd.factorize(
            np.concatenate([np.concatenate(sets) for sets in sets_by_batch])
        )
        self.vocabulary = pd.Index(unique_shingles)
        self.is_marked = np.zeros(len(unique_shingles), bool)

    def link_hosts(self) -> Iterator[tuple[int, int]]:
        is_shared = np.bincount(self.codes) > 1
        for i, (start, end) in enumerate(pairwise(self.offsets)):
            codes = self.codes[start:end]
            candidates = np.flatnonzero(
                (self.buckets[:i] == self.buckets[i]).any(axis=1)
            )
            match_ids = self._join(
                self.groups[i],
                codes[is_shared[codes]],
                end - start,
                self.sketches[i],
                candidates,
            )
            yield from ((self.ids[i], match_id) for match_id in match_ids)

    def link_visitors(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        shingle_sets = self.rule.sets(batch["text"])
        sketches = set_sketch.compute_sketches(shingle_sets)
        buckets = self.rule.buckets(sketches)
        ids = np.asarray(batch["doc_id"])
        groups = np.asarray(batch["component"])
        for i, shingles in enumerate(shingle_sets):
            codes = self.vocabulary.get_indexer(shingles)
            candidates = np.flatnonzero((self.buckets == buckets[i]).any(axis=1))
            match_ids = self._join(
                groups[i], codes[codes >= 0], len(codes), sketches[i], candidates
            )
            yield from ((ids[i], match_id) for match_id in match_ids)

    def _join(
        self,
        group: int,
        codes: np.ndarray,
        size: int,
        sketch: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Merge the groups that match a document into `group`, returning one matching ID from each.

        `size` is the document's shingle count; `codes` are those shared with other indexed rows.
        """
        max_overlap = np.minimum(len(codes), self.sizes[candidates])
        can_match = self.rule.holds(max_overlap, size + self.sizes[candidates])
        candidates = candidates[can_match & (self.groups[candidates] != group)]
        if not len(candidates):
            return candidates
        estimates, is_plausible = set_sketch.estimate_jaccard(
            sketch,
            size,
            self.sketches[candidates],
            self.sizes[candidates],
            float(self.rule.threshold),
        )
        candidates = candidates[is_plausible][
            np.argsort(-estimates[is_plausible], kind="stable")
        ]
        # Verify each group's best candidate first. It usually matches, so the rest can be skipped.
        matches = self._confirm(codes, size, self._first_of_groups(candidates))
        remaining = candidates[~np.isin(self.groups[candidates], self.groups[matches])]
        matches = np.append(
            matches, self._first_of_groups(self._confirm(codes, size, remaining))
        )
        self.groups[np.isin(self.groups, self.groups[matches], kind="sort")] = group
        return self.ids[matches]

    def _confirm(
        self, codes: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity meets the threshold."""
        if not len(candidates):
            return candidates
        sizes = self.sizes[candidates]
        self.is_marked[codes] = True
        is_shared = self.is_marked[
            self.codes[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self.is_marked[codes] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[self.rule.holds(overlap, size + sizes)]

    def _first_of_groups(self, candidates: np.ndarray) -> np.ndarray:
        return candidates[np.unique(self.groups[candidates], return_index=True)[1]]
