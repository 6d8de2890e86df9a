"""An in-memory BM25 index over a bounded set of items, searched with block-max WAND.

A posting stores a term's *impact* on an item, and a query's score is the sum of the impacts of its
distinct terms. Items are partitioned into blocks by id. The index stores each term's maximum
impact, globally and per block, so a search can skip every item and block whose upper bound is below
the threshold without missing a match (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from purlin.llm.arrays import (
    sizes_to_offsets,
    distinct,
    parent_indices,
    concat_ranges,
    run_start_mask,
    batch_slices,
)

ITEMS_PER_BLOCK = 4
# Upper bounds and scores are summed in different orders, so rounding error must not drop a match.
EPSILON = 1e-9
CELLS_PER_STEP = 2**18


class BlockMaxIndex:
    """An inverted index built from one posting per (term, item) pair. Both ids are zero-based.

    Searches are fastest when more frequent terms have lower ids.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        order = np.lexsort([items, terms])
        self._items = items[order]
        self._impacts = impacts[order]
        self._blocks = int(items.max()) // ITEMS_PER_BLOCK + 1

        # An entry is the slice of a term's posting list that falls within one block.
        keys = (
            terms[order].astype(np.int64) * self._blocks
            + self._items // ITEMS_PER_BLOCK
        )
        starts = np.flatnonzero(run_start_mask(keys))
        self._entry_keys = keys[starts]
        self._entry_bounds = np.append(starts, len(keys))
        self._entry_maxima = np.maximum.reduceat(self._impacts, starts)
        entry_terms, self._entry_blocks = np.divmod(self._entry_keys, self._blocks)
        self._term_sizes = np.bincount(entry_terms)
        self._term_starts = sizes_to_offsets(self._term_sizes)[:-1]
        self._term_maxima = np.maximum.reduceat(self._entry_maxima, self._term_starts)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, item, score)`` for every score at or above a positive threshold.

        ``query_ids`` and ``terms`` are parallel arrays of (query, term) pairs, in any order.
        """
        vocab_size = len(self._term_sizes)
        query_ids, terms = np.divmod(
            distinct(query_ids * vocab_size + terms), vocab_size
        )
        offsets = sizes_to_offsets(np.bincount(query_ids))
        cumulative_cost = sizes_to_offsets(self._term_sizes[terms])[
            offsets
        ] + self._blocks * np.arange(len(offsets))
        for batch in batch_slices(cumulative_cost, CELLS_PER_STEP):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            blocks = self._open_blocks(
                terms[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
                threshold - EPSILON,
            )
            for query_idx, entries in blocks:
                for item, score in self._wand(entries, threshold):
                    yield batch.start + query_idx, item, score

    def _open_blocks(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the query index and entries of each block whose upper bound reaches the threshold.

        Queries are given as a ragged array. A query's longest posting lists are non-essential: their
        maxima sum to less than half the threshold. They contribute their global maxima to the bound
        and are probed only for blocks that remain candidates after scanning the essential lists.
        """
        sizes = np.diff(offsets)
        query_idx = parent_indices(sizes)
        prefix_sums = np.append(0, np.cumsum(self._term_maxima[terms]))
        is_nonessential = (
            prefix_sums[1:] - prefix_sums[offsets[query_idx]] < threshold / 2
        )
        nonessential_bounds = np.bincount(
            query_idx, self._term_maxima[terms] * is_nonessential, len(sizes)
        )

        lengths = self._term_sizes[terms] * ~is_nonessential
        entries = concat_ranges(self._term_starts[terms], lengths)
        cells = (
            np.repeat(query_idx * self._blocks, lengths) + self._entry_blocks[entries]
        )
        essential_bounds = np.bincount(
            cells, self._entry_maxima[entries], len(sizes) * self._blocks
        )
        query_idx, block_idx = np.nonzero(
            essential_bounds.reshape(-1, self._blocks) + nonessential_bounds[:, None]
            >= threshold
        )

        pair_idx = parent_indices(sizes[query_idx])
        keys = (
            terms[concat_ranges(offsets[query_idx], sizes[query_idx])] * self._blocks
            + block_idx[pair_idx]
        )
        entries = np.searchsorted(self._entry_keys, keys, "right") - 1
        has_entry = self._entry_keys[entries] == keys
        pair_idx = pair_idx[has_entry]
        entries = entries[has_entry]
        entry_offsets = sizes_to_offsets(np.bincount(pair_idx))
        for candidate in np.flatnonzero(
            np.bincount(pair_idx, self._entry_maxima[entries]) >= threshold
        ):
            yield int(query_idx[candidate]), entries[
                entry_offsets[candidate] : entry_offsets[candidate + 1]
            ]

    def _wand(
        self, entries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND on a block, scoring only pivot items, whose upper bound reaches the threshold."""
        starts = self._entry_bounds[entries]
        ends = self._entry_bounds[entries + 1]
        columns = self._items[starts], self._entry_maxima[entries], starts, ends
        cursors = list(zip(*(column.tolist() for column in columns)))
        while cursors:
            cursors.sort()
            upper_bounds = zip(accumulate(cursor[1] for cursor in cursors), cursors)
            pivot = next(
                (
                    cursor[0]
                    for bound, cursor in upper_bounds
                    if bound >= threshold - EPSILON
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = self._impacts[
                    [cursor[2] for cursor in cursors if cursor[0] == pivot]
                ].sum()
                if score >= threshold - EPSILON:
                    yield pivot, float(score)
                pivot += 1
            cursors = [
                advanced
                for cursor in cursors
                if (advanced := self._advance(cursor, pivot))
            ]

    def _advance(self, cursor: tuple, target_item: int) -> tuple | None:
        if cursor[0] >= target_item:
            return cursor
        _, max_impact, start, end = cursor
        position = next(
            (i for i in range(start + 1, end) if self._items[i] >= target_item), None
        )
        return (
            None
            if position is None
            else (int(self._items[position]), max_impact, position, end)
        )
