"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Entries are grouped into blocks of eight, and the index stores each term's maximum impact overall
and per block. A query skips blocks whose maxima sum to less than the threshold. In the remaining
blocks, cursors advance from pivot to pivot, and an entry is scored only when they align on it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tidewell.llm.arrays import distinct, concat_ranges, run_offsets, slice_by_size

_BLOCK_SIZE = 8
_MAX_CURSORS = 2**19

# Lookup tables: the first remaining posting in each 8-bit mask, and the mask to skip to each slot.
_FIRST_SLOT = np.array([(mask & -mask).bit_length() - 1 for mask in range(256)])
_FROM_SLOT = np.array(
    [0xFF << slot & 0xFF for slot in range(_BLOCK_SIZE + 1)], np.uint8
)


class BlockMaxIndex:
    """An inverted index whose postings store each term's contribution to an entry's score."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms, (blocks, slots) = terms[order], np.divmod(entries[order], _BLOCK_SIZE)
        self.impacts = impacts[order].astype(float)
        self.n_blocks = blocks.max() + 1
        # A run is one term's postings in one block.
        self.run_starts = runs = run_offsets(terms, blocks)[:-1]
        self.run_blocks = blocks[runs]
        self.run_maxima = np.maximum.reduceat(self.impacts, runs)
        self.run_masks = np.bitwise_or.reduceat(1 << slots, runs).astype(np.uint8)
        self.first_run = run_offsets(terms[runs])
        self.terms = pd.Index(terms[runs[self.first_run[:-1]]])
        self.term_maxima = np.maximum.reduceat(self.run_maxima, self.first_run[:-1])

    def codes(self, terms: np.ndarray) -> np.ndarray:
        """Return the integer code of each term, or -1 if it is not in the index."""
        return self.terms.get_indexer(terms)

    def retrieve(
        self, queries: np.ndarray, codes: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return all (query, entry, score) scoring at least `threshold`, which must be positive.

        Query `queries[i]` contains the term `codes[i]`. Terms are deduplicated within each query.
        """
        pairs = distinct((queries << 32 | codes)[codes >= 0])
        queries, codes = pairs >> 32, pairs & 0xFFFFFFFF
        can_qualify = (
            np.bincount(queries, self.term_maxima[codes])[queries] >= threshold
        )
        queries = queries[can_qualify]
        codes = codes[can_qualify]
        query_offsets = run_offsets(queries)
        n_runs = np.diff(self.first_run)[codes]
        n_cursors = np.add.reduceat(n_runs, query_offsets[:-1])

        results = [np.empty((0, 3), np.int64)]
        for batch in slice_by_size(n_cursors + self.n_blocks, _MAX_CURSORS):
            terms = slice(query_offsets[batch.start], query_offsets[batch.stop])
            runs = concat_ranges(self.first_run[codes[terms]], n_runs[terms])
            # A cell is a (query, block) pair.
            cells = np.repeat(
                np.arange(batch.stop - batch.start) * self.n_blocks, n_cursors[batch]
            )
            cells += self.run_blocks[runs]
            is_active = np.bincount(cells, self.run_maxima[runs]) >= threshold
            cursors = np.flatnonzero(is_active[cells])
            active_queries, active_blocks = np.divmod(
                np.flatnonzero(is_active), self.n_blocks
            )
            active_queries = queries[query_offsets[batch]][active_queries]
            active_cells = np.cumsum(is_active)[cells[cursors]] - 1
            for hits, slots, scores in self._pivot(
                active_cells, runs[cursors], threshold
            ):
                entries = active_blocks[hits] * _BLOCK_SIZE + slots
                results.append(np.column_stack([active_queries[hits], entries, scores]))
        return np.concatenate(results)

    def _pivot(
        self, cells: np.ndarray, runs: np.ndarray, threshold: int
    ) -> Iterator[tuple]:
        """Advance each cell's cursors through their runs; yield (cells, slots, scores) for hits."""
        remaining = self.run_masks[runs]
        while len(runs):
            n_cells = cells.max() + 1
            slots = _FIRST_SLOT[remaining]
            bounds = np.bincount(
                cells * _BLOCK_SIZE + slots,
                self.run_maxima[runs],
                n_cells * _BLOCK_SIZE,
            )
            bounds = bounds.reshape(n_cells, _BLOCK_SIZE).cumsum(axis=1)
            pivots = np.count_nonzero(bounds < threshold, axis=1)
            is_aligned = (np.count_nonzero(bounds == 0, axis=1) == pivots) & (
                pivots < _BLOCK_SIZE
            )

            at_pivot = np.flatnonzero(np.where(is_aligned, pivots, -1)[cells] == slots)
            n_consumed = np.bitwise_count(
                self.run_masks[runs[at_pivot]] ^ remaining[at_pivot]
            )
            impacts = self.impacts[self.run_starts[runs[at_pivot]] + n_consumed]
            scores = np.bincount(cells[at_pivot], impacts, n_cells).astype(np.int64)
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]

            remaining = remaining & _FROM_SLOT[pivots + is_aligned][cells]
            active = np.flatnonzero(remaining)
            cells = cells[active]
            runs = runs[active]
            remaining = remaining[active]
