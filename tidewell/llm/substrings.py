"""Deduplicate substrings across documents using fixed-block anchors, keeping the first occurrence.

Each text is split into non-overlapping blocks of half a window, rounded up, so every window
contains a full block. The blocks form an index that is probed with block-length rolling windows.
Only hits are extended: first to the enclosing windows, then along the source document for as long
as the two texts match.

The corpus is partitioned into shards, and the index into the same number of buckets. Each shard
deduplicates its fingerprints before the shuffle, so even a passage found in a third of all
documents adds only one entry per shard to a bucket. Hits are never compared pairwise.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tidewell.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix,
    sizes_to_offsets,
    run_offsets,
    to_struct_array,
)
from tidewell.llm.corpus import select_id_and_text, compute_shard_count
from tidewell.llm.parcels import Parcels
from tidewell.llm.words import Words

SHARD_BYTES = 6 * 2**20

_RESULT_SCHEMA = """doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
    repeats ARRAY<STRUCT<start BIGINT, end BIGINT, source_id BIGINT, source_start BIGINT>>"""

# Per-shard flags stored in the two lowest bits of an anchor's fingerprint.
_IS_BLOCK, _IS_REPEATED = 1, 2
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. Each input row produces one row
    with `doc_id`, the remaining `text`, `n_words`, `n_removed` and `repeats`. A repeat is a maximal
    word range [`start`, `end`) whose windows first occur, in the same order, in document
    `source_id` starting at word `source_start`.

    Null texts are treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other. Other columns are ignored, and empty input gives empty output.
    Texts are never truncated; a task needs memory of about 40x `shard_bytes` or its longest text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_id_and_text(documents)
    n_shards = compute_shard_count(texts, shard_bytes)
    source_dtypes = {"key": np.uint64, "doc_id": np.int64, "place": np.int32}
    stages = _DedupStages(
        window,
        n_shards,
        anchors=Parcels.between(n_shards, anchor=np.uint32),
        windows=Parcels.between(n_shards, **source_dtypes, has_later=np.bool),
        sources=Parcels.between(n_shards, **source_dtypes),
    )
    # All three passes over the shards reuse a single shuffle of the texts.
    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    shards = texts.withColumn("shard", shard_id).groupBy("shard")

    anchors = shards.applyInArrow(
        lambda rows: stages.list_anchors(rows), stages.anchors.schema
    )
    hits = stages.anchors.deliver(anchors).applyInArrow(
        lambda bucket: stages.probe(bucket), stages.anchors.schema
    )
    windows = shards.cogroup(stages.anchors.deliver(hits)).applyInArrow(
        lambda rows, shard_hits: stages.extend(rows, shard_hits), stages.windows.schema
    )
    sources = stages.windows.deliver(windows).applyInArrow(
        lambda bucket: stages.find_sources(bucket), stages.sources.schema
    )
    return shards.cogroup(stages.sources.deliver(sources)).applyInArrow(
        lambda rows, shard_sources: stages.cut(rows, shard_sources), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DedupStages:
    """The deduplication stages, each of which processes one document shard or one index bucket."""

    window: int
    n_shards: int
    anchors: Parcels
    windows: Parcels
    sources: Parcels

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Send each distinct rolling probe fingerprint to its bucket, flagging the blocks."""
        shard_id, _, words = _read_shard(rows)
        anchors = self._anchors(words.window_hashes(self.block))
        anchors |= words.places() % self.block == 0
        anchors = np.sort(anchors[words.starts_window(self.block)])
        runs = run_offsets(anchors >> 2)
        anchors = anchors[runs[1:] - 1]
        anchors[np.diff(runs) > 1] |= _IS_REPEATED
        return self.anchors.pack(shard_id, anchors >> 32, anchor=anchors)

    def probe(self, bucket: pa.Table) -> pa.Table:
        """Return to each shard its anchors that match an indexed block and occur more than once."""
        received = self.anchors.unpack(bucket)
        entries = np.sort(
            received["anchor"].astype(np.uint64) << 32 | received["sender"]
        )
        runs = run_offsets(entries >> 34)
        flags = np.bitwise_or.reduceat(entries >> 32, runs[:-1])
        sizes = np.diff(runs)
        is_hit = (flags & _IS_BLOCK > 0) & ((flags & _IS_REPEATED > 0) | (sizes > 1))
        hits = entries[np.repeat(is_hit, sizes)]
        return self.anchors.pack(
            bucket["to"][0].as_py(), hits & 0xFFFFFFFF, anchor=hits >> 34 << 2
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend hits to the enclosing windows and emit each one's first occurrence per shard."""
        shard_id, ids, words = _read_shard(rows)
        probes = words.window_hashes(self.block)
        received = self.anchors.unpack(hits)
        anchors = pd.Index(received["sender"] << 32 | received["anchor"])
        is_hit = anchors.get_indexer(self._anchors(probes)) >= 0
        contains_hit = is_hit.copy()
        for offset in range(1, self.window - self.block + 1):
            contains_hit[:-offset] |= is_hit[offset:]

        starts = np.flatnonzero(contains_hit & words.starts_window(self.window))
        keys = self._window_keys(probes, starts)
        order = np.argsort(keys, kind="stable")
        runs = run_offsets(keys[order])
        first = starts[order[runs[:-1]]]
        last = starts[order[runs[1:] - 1]]
        # Ids and positions compress well in document order.
        first, last = np.sort(first), last[np.argsort(first)]
        word_doc_ids = ids.fill_null(_MAX_DOC_ID).to_numpy()[words.owners]
        # Bucket by a second hash so the key collision rate does not grow with the corpus.
        bucket_hash = mix(probes[first] ^ mix(probes[first + self.window - self.block]))
        return self.windows.pack(
            shard_id,
            bucket_hash % self.n_shards,
            key=self._window_keys(probes, first),
            doc_id=word_doc_ids[first],
            place=words.places()[first],
            has_later=word_doc_ids[last] > word_doc_ids[first],
        )

    def find_sources(self, bucket: pa.Table) -> pa.Table:
        """Send each window's first occurrence in the corpus to the shards that duplicate it."""
        received = self.windows.unpack(bucket)
        keys = received["key"]
        ids = received["doc_id"]
        positions = received["place"]
        order = np.lexsort((positions, ids))
        _, first_indices, inverse = np.unique(
            keys[order], return_index=True, return_inverse=True
        )
        source_indices = order[first_indices[inverse]]
        is_repeat = received["has_later"][order] | (ids[source_indices] < ids[order])
        target_shards, source_indices = (
            received["sender"][order[is_repeat]],
            source_indices[is_repeat],
        )
        payload = {
            name: received[name][source_indices] for name in self.sources.columns
        }
        return self.sources.pack(bucket["to"][0].as_py(), target_shards, **payload)

    def cut(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Merge consecutive windows from the same source into maximal repeats and remove them."""
        _, ids, words = _read_shard(rows)
        received = self.sources.unpack(sources)
        starts = np.flatnonzero(words.starts_window(self.window))
        keys = self._window_keys(words.window_hashes(self.block), starts)
        source_keys, source_indices = np.unique(received["key"], return_index=True)
        matches = pd.Index(source_keys).get_indexer(keys)
        starts = starts[matches >= 0]
        matches = source_indices[matches[matches >= 0]]
        source_id = received["doc_id"][matches]
        is_later = (
            source_id < ids.fill_null(_MAX_DOC_ID).to_numpy()[words.owners[starts]]
        )
        starts = starts[is_later]
        source_id = source_id[is_later]
        source_start = received["place"][matches[is_later]].astype(np.int64)

        doc_indices = words.owners[starts]
        row_numbers = np.arange(len(starts))
        runs = run_offsets(
            doc_indices, source_id, starts - row_numbers, source_start - row_numbers
        )
        first = runs[:-1]
        sizes = np.diff(runs) + self.window - 1
        positions = starts[first] - words.offsets[doc_indices[first]]
        repeats = to_struct_array(
            start=positions,
            end=positions + sizes,
            source_id=source_id[first],
            source_start=source_start[first],
        )
        is_removed = _coverage_mask(
            len(words.starts), starts[first], starts[first] + sizes
        )
        return pa.table(
            {
                "doc_id": ids,
                "text": _remove_word_ranges(
                    words, starts[first], starts[first] + sizes
                ),
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
                "repeats": to_list_array(
                    repeats, np.searchsorted(starts[first], words.offsets)
                ),
            }
        )

    def _anchors(self, probes: np.ndarray) -> np.ndarray:
        """Pack a bucket id into the high bits and a short fingerprint into the low bits.

        A false positive only costs an unnecessary extension.
        """
        return ((probes >> 32) * self.n_shards) >> 32 << 32 | probes & 0xFFFFFFFC

    def _window_keys(self, probes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each window by combining its first and last probes, which together cover it."""
        return mix(probes[starts]) + probes[starts + self.window - self.block]


def _read_shard(rows: pa.Table) -> tuple[int, pa.Array, Words]:
    """Return the shard id, and the shard's document ids and words sorted by `doc_id`."""
    sorted_rows = rows.sort_by("doc_id")
    words = Words.between_spaces(sorted_rows["text"].combine_chunks())
    return rows["shard"][0].as_py(), sorted_rows["doc_id"].combine_chunks(), words


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag which of `size` positions fall in any range. Starts and ends must both be sorted."""
    bounds = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges from the texts, preserving the surrounding whitespace."""
    keep_mask = ~_coverage_mask(
        len(words.data), words.starts[starts], words.ends[ends - 1]
    )
    keep_mask[words.text_offsets[1:] - 1] = False
    sizes = np.add.reduceat(keep_mask, words.text_offsets[:-1], dtype=np.int32)
    return to_binary_array(words.data[keep_mask], sizes_to_offsets(sizes)).view(
        pa.string()
    )
