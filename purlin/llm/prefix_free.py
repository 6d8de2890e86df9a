"""Build suffix arrays for repetitive text within a single task, using prefix-free parsing.

A *trigger* is a short window whose rolling hash is a multiple of a modulus. A *phrase* runs from
one trigger to the end of the next, so no phrase suffix longer than a trigger is a proper prefix of
another. Text suffixes can therefore be sorted by their phrase suffixes, using the suffix array of
the *dictionary* of distinct phrases. Ties are broken by the subsequent phrases, using the suffix
array of the *parse*. For repetitive text, both are much smaller than the input
(Boucher et al., "Prefix-free parsing for building big BWTs", 2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from purlin.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)

TRIGGER_BYTES = 3
TRIGGER_MODULUS = 16
END_OF_TEXT = 0


class PrefixFreeParse(NamedTuple):
    """Texts encoded as a ragged array of phrase ids, with a ragged dictionary of the phrases."""

    starts: np.ndarray
    phrases: np.ndarray
    text_bounds: np.ndarray
    dictionary: np.ndarray
    phrase_bounds: np.ndarray


def sort_suffixes(
    content: np.ndarray, offsets: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Build a generalized suffix array of ragged bytes, omitting suffixes below ``min_length``."""
    symbols = np.insert(content.astype(np.uint16) + 1, offsets[1:], END_OF_TEXT)
    parse = parse_phrases(symbols, offsets + np.arange(len(offsets)))
    dictionary_ranks = suffix_ranks(parse.dictionary, parse.phrase_bounds)
    phrase_offsets = parse.phrase_bounds[parse.phrases]
    next_ranks = np.append(
        suffix_ranks(dictionary_ranks[phrase_offsets], parse.text_bounds)[1:], 0
    )

    counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    suffixes = concat_ranges(offsets[:-1], counts)
    positions = suffixes + parent_indices(counts)
    phrase_indices = parent_indices(np.diff(parse.starts, append=len(symbols)))[
        positions
    ]
    phrase_suffix_ranks = dictionary_ranks[
        positions + (phrase_offsets - parse.starts)[phrase_indices]
    ]
    return suffixes[
        np.argsort(phrase_suffix_ranks * len(next_ranks) + next_ranks[phrase_indices])
    ]


def parse_phrases(symbols: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split ragged 16-bit texts, each terminated by ``END_OF_TEXT``, into phrases at triggers."""
    triggers = np.flatnonzero(
        rolling_hashes(symbols, TRIGGER_BYTES) % TRIGGER_MODULUS == 0
    )
    text_ends = offsets[np.searchsorted(offsets, triggers, "right")]
    is_start = np.zeros(len(symbols), bool)
    is_start[triggers[triggers + TRIGGER_BYTES < text_ends]] = True
    is_start[offsets[:-1]] = True

    starts = np.flatnonzero(is_start)
    text_offsets = np.searchsorted(starts, offsets)
    sizes = np.diff(starts, append=len(symbols)) + TRIGGER_BYTES
    sizes[text_offsets[1:] - 1] -= TRIGGER_BYTES
    encoded = to_binary_array(
        symbols[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    ).dictionary_encode()
    dictionary, byte_offsets = to_ragged_bytes(encoded.dictionary)
    phrase_ids = encoded.indices.to_numpy()
    return PrefixFreeParse(
        starts, phrase_ids, text_offsets, dictionary.view(np.uint16), byte_offsets // 2
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of ragged symbols by prefix doubling. Equal suffixes tie."""
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys = keys << bits | padded[step : step + size] * (suffix_lengths > step)

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _run_starts(is_run_start)
            - _run_starts(run_start_mask(prev_ranks))
        )
        is_singleton = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_singleton & (suffix_lengths[tied] >= prefix_length)]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_length *= 2
    return ranks


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
