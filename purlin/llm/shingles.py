"""Exact word-shingle comparison for a bounded set of texts, using the words rather than hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from purlin.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    distinct,
    parent_indices,
    concat_ranges,
)
from purlin.llm.words import WHITE_SPACE, TokenizedTexts, split_words

SHINGLES_PER_PRODUCT = 4096


def shingle_positions(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word ids, the start offset of each shingle, and the shingle count per text.

    A text with fewer than ``size`` words is padded with the id -1, so it has one shingle.
    """
    lengths = np.diff(words.bounds)
    padded_lengths = np.maximum(lengths, size)
    ids = np.insert(
        words.ids, np.repeat(words.bounds[1:], padded_lengths - lengths), -1
    )
    counts = padded_lengths - size + 1
    return ids, concat_ranges(sizes_to_offsets(padded_lengths)[:-1], counts), counts


class ShingleSets:
    """The shingle sets of a batch of texts, stored as sorted (shingle id, text index) pairs."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, size: int):
        words = split_words(texts, WHITE_SPACE)
        ids, starts, counts = shingle_positions(words, size)
        windows = sliding_window_view(ids, size)[starts]
        encoded = to_binary_array(
            windows, np.arange(len(starts) + 1) * size
        ).dictionary_encode()
        pairs = encoded.indices.to_numpy().astype(np.int64) * len(
            texts
        ) + parent_indices(counts)

        self._shingle, self._text = np.divmod(distinct(pairs), len(texts))
        self._sizes = np.bincount(self._text)
        self._vocabulary = words.vocabulary
        self._word_ids = (
            to_ragged_bytes(encoded.dictionary)[0].view(ids.dtype).reshape(-1, size)
        )

    def similarities(self, is_left: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Compute pairwise Jaccard similarities of left and right texts using matrix products.

        Entries that compare a text with itself are not meaningful.
        """
        left_counts, right_counts = (
            np.bincount(self._shingle, mask[self._text]) for mask in (is_left, is_right)
        )
        is_common = (
            (left_counts > 0) & (right_counts > 0) & (np.bincount(self._shingle) > 1)
        )
        pair_mask = is_common[self._shingle]
        column_idx = (np.cumsum(is_common) - 1)[self._shingle[pair_mask]]
        text_idx = self._text[pair_mask]

        intersection = np.zeros((is_left.sum(), is_right.sum()))
        n_columns = is_common.sum()
        for start in range(0, n_columns, SHINGLES_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(column_idx, [start, start + SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (len(is_left), min(SHINGLES_PER_PRODUCT, n_columns - start)), np.float32
            )
            incidence[text_idx[chunk], column_idx[chunk] - start] = 1
            intersection += incidence[is_left] @ incidence[is_right].T
        return intersection / (
            self._sizes[is_left, None] + self._sizes[is_right] - intersection
        )

    def centre(self, threshold: float, blended: bool) -> pa.Array:
        """Return the shingles of the text with the most neighbours at or above ``threshold``.

        If ``blended``, return the majority shingles across that text and its neighbours instead.
        """
        all_texts = np.ones(len(self._sizes), bool)
        adjacency = (self.similarities(all_texts, all_texts) >= threshold) & ~np.diag(
            all_texts
        )
        centre_idx = adjacency.sum(axis=1).argmax()
        is_selected = adjacency[centre_idx] & blended
        is_selected[centre_idx] = True
        doc_frequency = np.bincount(self._shingle, is_selected[self._text])
        return self._spelled().filter(2 * doc_frequency > is_selected.sum())

    def similarity_to(self, centre: pa.Array) -> np.ndarray:
        """Return each text's Jaccard similarity to ``centre``, which may come from other texts."""
        is_in_centre = np.asarray(pc.is_in(self._spelled(), centre))
        intersection = np.bincount(self._text, is_in_centre[self._shingle])
        return intersection / (self._sizes + len(centre) - intersection)

    def _spelled(self) -> pa.Array:
        vocabulary = self._vocabulary.cast(pa.binary())
        words = (
            vocabulary.take(pa.array(ids, mask=ids < 0)) for ids in self._word_ids.T
        )
        return pc.binary_join_element_wise(*words, b" ", null_handling="replace")
