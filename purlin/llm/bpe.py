"""Byte-level byte-pair encoding (BPE) of a single text, using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. Among the tokens ending at a given byte, exactly one is therefore compatible with the last
token of the preceding prefix. Backtracking through the table of these *last tokens* yields the
encoding of any prefix, and appending bytes never changes existing entries (van Antwerpen and
Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, partial
from pathlib import Path
from sys import getsizeof
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex

# Pre-tokenization splits text into pieces: words, contractions, numbers, symbols and whitespace.
# Tokens never cross piece boundaries. The most common alternative is tried first.
SPLIT_PATTERN = regex.compile(
    r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
# Maximum number of preceding pieces an edit can affect: "'" and "r" merge when "e" is appended.
PIECES_BEFORE_EDIT = 2
NO_TOKEN = -1
PAIR_CACHE_BYTES = 48 * 2**20


class PrefixTable(NamedTuple):
    """The last token of each byte prefix, plus piece start offsets in code points and in bytes.

    Both offset lists end with the length of the text.
    """

    last_tokens: list[int]
    piece_starts: list[int]
    byte_starts: list[int]


EMPTY_TABLE = PrefixTable([], [0], [0])


class BoundedCache(dict):
    """A memoization cache that is cleared once its entries reach ``max_bytes``."""

    def __init__(self, func: Callable, max_bytes: int):
        self._function = func
        self._limit = max_bytes
        self._bytes = 0

    def __missing__(self, key):
        if self._bytes >= self._limit:
            self._bytes = 0
            self.clear()
        result = self[key] = self._function(key)
        self._bytes += getsizeof(key) + getsizeof(result)
        return result


class Tokenizer:
    """A BPE tokenizer whose token ids are also merge ranks: lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._compatible = BoundedCache(
            partial(_is_compatible, self._ranks, self._tokens), PAIR_CACHE_BYTES
        )

    def __reduce__(self):
        return Tokenizer, (self._ranks,)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a local vocabulary file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by id. Unused ids are null."""
        return pa.array(self._tokens, pa.large_binary())

    def encode_piece(self, piece: str) -> bytes:
        """Encode one piece as packed 32-bit token ids."""
        return array("i", self.token_ids(self.last_tokens(piece.encode()))).tobytes()

    def token_ids(self, last_tokens: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a table of last tokens."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def last_tokens(self, piece: bytes, precomputed: Iterable[int] = ()) -> list[int]:
        """Return the last token of each prefix of a piece, resuming after ``precomputed`` entries.

        A piece that is in the vocabulary is encoded as one token, even if no merges produce it.
        """
        table = [NO_TOKEN, *precomputed]
        compatible = self._compatible
        vocab_size = len(self._tokens)
        start = max(0, len(table) - self._longest)
        for end, (token, size) in self._matcher.iter(piece.decode("latin-1"), start):
            # One candidate must be compatible, so the single byte, matched last, needs no check.
            if end + 1 == len(table) and (
                size == 1 or compatible[table[-size] * vocab_size + token]
            ):
                table.append(token)
        table[-1] = self._ranks.get(piece, table[-1])
        return table[1:]

    def edit(
        self, text: str, table: PrefixTable, start: int, end: int, replacement: str
    ) -> PrefixTable:
        """Return the prefix table after replacing ``text[start:end]`` with ``replacement``.

        Only the bytes between the edit and the next unchanged piece boundary are re-encoded.
        """
        edited_text = text[:start] + replacement + text[end:]
        char_shift = len(edited_text) - len(text)
        piece_idx = max(0, bisect_left(table.piece_starts, start) - PIECES_BEFORE_EDIT)
        tokens = table.last_tokens[: table.byte_starts[piece_idx]]
        starts = table.piece_starts[: piece_idx + 1]
        byte_starts = table.byte_starts[: piece_idx + 1]

        for match in SPLIT_PATTERN.finditer(edited_text, starts[-1]):
            piece, num_reusable = match[0].encode(), 0
            piece_idx = bisect_left(table.piece_starts, match.start())
            if match.start() < start and table.piece_starts[piece_idx] == match.start():
                unchanged_end = min(
                    start, match.end(), table.piece_starts[piece_idx + 1]
                )
                num_reusable = len(text[match.start() : unchanged_end].encode()) - 1
            tokens += self.last_tokens(
                piece, table.last_tokens[len(tokens) : len(tokens) + num_reusable]
            )
            starts.append(match.end())
            byte_starts.append(len(tokens))

            piece_idx = bisect_left(
                table.piece_starts, max(match.end() - char_shift, end)
            )
            if table.piece_starts[piece_idx] == match.end() - char_shift:
                byte_shift = len(tokens) - table.byte_starts[piece_idx]
                tokens += table.last_tokens[table.byte_starts[piece_idx] :]
                starts += [
                    offset + char_shift
                    for offset in table.piece_starts[piece_idx + 1 :]
                ]
                byte_starts += [
                    offset + byte_shift for offset in table.byte_starts[piece_idx + 1 :]
                ]
                break
        return PrefixTable(tokens, starts, byte_starts)

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._ranks))

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton that yields token matches by end offset, longest first."""
        matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        matcher.make_automaton()
        return matcher


def _is_compatible(
    vocabulary: dict[bytes, int], by_id: list[bytes | None], pair: int
) -> bool:
    """Check whether a token pair, or a lone initial token, re-encodes to the same tokens."""
    tokens = [
        by_id[token_id] for token_id in divmod(pair, len(by_id)) if token_id != NO_TOKEN
    ]
    parts = [bytes([byte]) for byte in b"".join(tokens)]
    get_rank = vocabulary.get
    sentinel_rank = len(by_id)
    ranks = [
        get_rank(left + right, sentinel_rank) for left, right in zip(parts, parts[1:])
    ]
    while (min_rank := min(ranks, default=sentinel_rank)) < sentinel_rank:
        merge_idx = ranks.index(min_rank)
        parts[merge_idx] += parts.pop(merge_idx + 1)
        del ranks[merge_idx]
        for i in range(max(0, merge_idx - 1), min(merge_idx + 1, len(ranks))):
            ranks[i] = get_rank(parts[i] + parts[i + 1], sentinel_rank)
    return parts == tokens
