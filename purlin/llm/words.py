"""Vectorized tokenization of a batch of texts into dictionary-encoded lowercase words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purlin.llm.arrays import to_binary_array, to_ragged_bytes


class Separators(NamedTuple):
    """Word delimiters: a boolean lookup table by byte, and a regex for non-ASCII characters."""

    by_byte: np.ndarray
    beyond_ascii: str


WHITE_SPACE = Separators(
    np.array([code < 128 and chr(code).isspace() for code in range(256)]),
    r"[^\PZ ]|\x{85}",
)
PUNCTUATION_AND_SPACE = Separators(
    np.array([code < 128 and not chr(code).isalnum() for code in range(256)]),
    r"[^\x00-\x7f\pL\pM\pN]",
)


class TokenizedTexts(NamedTuple):
    """Texts as a ragged array of indices into ``vocabulary``, which holds their words in UTF-8."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: Separators
) -> TokenizedTexts:
    """Tokenize texts into lowercase words. Two words share an id if and only if they are equal."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separators.beyond_ascii, " "
    )
    content, bounds = to_ragged_bytes(normalized)
    is_separator = separators.by_byte.take(content)
    follows_separator = np.append(True, is_separator)
    follows_separator[bounds] = True

    byte_indices = np.flatnonzero(~is_separator)
    word_starts = np.flatnonzero(follows_separator[byte_indices])
    encoded = to_binary_array(
        content[byte_indices], np.append(word_starts, len(byte_indices))
    ).dictionary_encode()
    word_bounds = np.searchsorted(byte_indices[word_starts], bounds)
    return TokenizedTexts(encoded.indices.to_numpy(), word_bounds, encoded.dictionary)
