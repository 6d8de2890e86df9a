"""Exact substring deduplication: remove byte spans that already occur in an earlier document.

Equal substrings are adjacent in the corpus's suffix array. The suffix array is built per shard
with prefix-free parsing, and only for text that may contain duplicates:

1. Documents are packed into blocks of a few megabytes. Every window of the target length has an
   *anchor* (minimizer): the minimum hash of its half-length substrings. Equal windows have equal
   anchors, and consecutive windows with the same anchor form a *segment*.
2. Anchors are counted across the corpus. A segment whose anchor occurs once has no duplicates.
3. The remaining segments are deduplicated per block and partitioned into shards by anchor. To
   avoid skew, the windows of a hot anchor are partitioned individually by their own hashes.
4. Each shard holds highly repetitive text. Its suffixes are sorted, adjacent ones are compared byte
   by byte, and the windows that occur in an earlier document are reported back to their blocks.

Hashes only determine where a window is compared, so collisions affect speed but never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    find,
    mix64,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    batch_slices,
)
from purlin.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    serialize_table,
    deserialize_tables,
)
from purlin.llm.prefix_free import sort_suffixes
from purlin.workspace import checkpoint

RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

BLOCKS_PER_SHARD = 4
# The result for a segment is a 64-bit mask with one bit per window.
SEGMENT_WINDOWS = 64
# Chunk size for hashing and sorting, small enough to keep their arrays in the CPU cache.
STEP_BYTES = 2**16
NULL_ID_RANK = np.iinfo(np.int64).max


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 2**22,
    crowded: int = 2**14,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the text's UTF-8 size ``n_bytes``, the maximal
    removed ``spans`` as byte offsets, and the ``kept`` bytes, which may contain partial characters.
    Other columns are ignored. Matches are found in the original text and never cross documents.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with the same
    id are not deduplicated against each other, so duplicate rows get identical results. Null ids
    sort last. A very long text is searched in full, in its own block. Empty input returns no rows.

    The other parameters only affect performance: ``block_bytes`` is the target block size,
    ``crowded`` is the segment count at which an anchor is split as a hot key, and ``fan_out`` is
    the maximum number of packets that a block or shard sends.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text")
    )
    packed = texts.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), "texts binary"
    )
    blocks = checkpoint(packed.withColumn("stop", F.monotonically_increasing_id()))
    n_blocks = max(1, blocks.count())
    router = ShuffleRouter(n_blocks, fan_out)
    finder = _RepeatedSpanFinder(
        length, math.ceil(n_blocks / BLOCKS_PER_SHARD), crowded, router
    )

    shared = router.answer(
        blocks.mapInArrow(finder.send_anchors, PACKET_SCHEMA), finder.shared_anchors
    )
    blocks = _join_responses(blocks, shared, "shared")
    seen = router.answer(
        blocks.mapInArrow(finder.send_segments, PACKET_SCHEMA), finder.seen_windows
    )
    return _join_responses(blocks, seen, "seen").mapInArrow(finder.cut, RESULT_SCHEMA)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks of about ``block_bytes``, regardless of the input batch size."""

    def serialize_block(rows: pa.Table) -> pa.RecordBatch:
        return pa.record_batch({"texts": [serialize_table(rows)]})

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks()
        offsets_with_ids = to_ragged_bytes(rows["text"])[1] + 8 * np.arange(
            len(rows) + 1
        )
        *full_slices, remainder = batch_slices(offsets_with_ids, block_bytes)
        yield from (serialize_block(rows[row_slice]) for row_slice in full_slices)
        pending = rows[remainder].to_batches()
    if pending:
        yield serialize_block(pa.Table.from_batches(pending))


def _join_responses(
    blocks: DataFrame, packets: DataFrame, output_col: str
) -> DataFrame:
    """Left-join each block to its responses. There is at most one response per record sent."""
    responses = packets.groupBy("stop").agg(F.collect_list("parcel").alias(output_col))
    return blocks.join(responses, "stop", "left")


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    content: np.ndarray
    bounds: np.ndarray
    shared: list[bytes] | None
    seen: list[bytes] | None

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            docs = deserialize_tables([row["texts"]])
            ids = docs["doc_id"].combine_chunks()
            texts = to_ragged_bytes(docs["text"])
            yield _Block(row["stop"], ids, *texts, row.get("shared"), row.get("seen"))


class _Segments(NamedTuple):
    """Runs of consecutive windows in a block, each with a start offset, window count and anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


class _Candidates(NamedTuple):
    """A block's candidate duplicate segments, with indices into a table of distinct segments."""

    segments: _Segments
    ranks: np.ndarray
    entries: np.ndarray
    distinct: pa.Table


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    """The executor-side steps that process blocks and shards, in execution order."""

    length: int
    shards: int
    crowded: int
    routing: ShuffleRouter

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _open_blocks(batches):
            anchors, counts = np.unique(
                self._segments(block).anchors, return_counts=True
            )
            yield from self._ask(pa.table({"anchor": anchors, "count": counts}), block)

    def shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        _, anchor_idx = np.unique(
            anchor_counts["anchor"].to_numpy(), return_inverse=True
        )
        totals = np.bincount(anchor_idx, anchor_counts["count"].to_numpy())[anchor_idx]
        responses = {
            "address": anchor_counts["block"],
            "anchor": anchor_counts["anchor"],
        }
        return pa.table(responses | {"is_crowded": totals >= self.crowded}).filter(
            totals > 1
        )

    def send_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _open_blocks(batches):
            if block.shared:
                yield from self._ask(self._candidates(block).distinct, block)

    def seen_windows(self, shard: pa.Table) -> pa.Table:
        """Find duplicate windows, sorting a few anchors at a time as matches share an anchor."""
        shard = shard.sort_by("anchor")
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(shard["anchor"].to_numpy())), len(shard)
        )
        chunks = batch_slices(
            to_ragged_bytes(shard["text"])[1][run_offsets], STEP_BYTES
        )
        masks = np.concatenate(
            [
                self._earlier(shard[run_offsets[chunk.start] : run_offsets[chunk.stop]])
                for chunk in chunks
            ]
        )
        responses = {"address": shard["block"], "entry": shard["entry"], "mask": masks}
        return pa.table(responses).filter(masks != 0)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _open_blocks(batches):
            window_starts = (
                self._repeated_windows(block) if block.shared else np.zeros(0, np.int64)
            )
            doc_idx = block.documents_at(window_starts)
            is_span_start = run_start_mask(doc_idx)
            is_span_start[1:] |= np.diff(window_starts) > self.length
            ends = window_starts[np.roll(is_span_start, -1)] + self.length
            yield _remove_spans(
                block, doc_idx[is_span_start], window_starts[is_span_start], ends
            )

    def _ask(self, records: pa.Table, block: _Block) -> list[pa.RecordBatch]:
        records = records.append_column("address", [records["anchor"].to_numpy() >> 32])
        records = records.append_column("block", [np.full(len(records), block.number)])
        return self.routing.send(records, block.number).to_batches()

    def _as_anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to anchors: the shard id in the high bits, followed by 32 hash bits."""
        mixed = mix64(hashes)
        return ((mixed % self.shards) << 32 | mixed >> 32).astype(np.int64)

    def _steps(self, block: _Block) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(block.content) + 1, STEP_BYTES):
            yield start, block.content[start : start + STEP_BYTES + self.length - 1]

    def _segments(self, block: _Block) -> _Segments:
        width = (self.length + 1) // 2
        window_ends = np.maximum(block.bounds[1:] - self.length + 1, block.bounds[:-1])
        is_start = np.zeros(len(block.content) + 1, bool)
        is_start[block.bounds] = is_start[window_ends] = True
        runs = []
        for offset, content in self._steps(block):
            minimizers = _sliding_minima(
                rolling_hashes(content, width), self.length - width + 1
            )
            run_starts = np.flatnonzero(
                run_start_mask(minimizers) | is_start[offset : offset + len(minimizers)]
            )
            runs.append(
                (
                    run_starts + offset,
                    np.diff(run_starts, append=len(minimizers)),
                    minimizers[run_starts],
                )
            )
        starts, n_windows, minimizers = map(np.concatenate, zip(*runs))

        is_within_doc = starts < window_ends[block.documents_at(starts)]
        n_segments = -(-n_windows // SEGMENT_WINDOWS) * is_within_doc
        run_idx = parent_indices(n_segments)
        offsets = SEGMENT_WINDOWS * concat_ranges(np.zeros_like(n_segments), n_segments)
        n_windows = np.minimum(n_windows[run_idx] - offsets, SEGMENT_WINDOWS)
        return _Segments(
            starts[run_idx] + offsets, n_windows, self._as_anchors(minimizers[run_idx])
        )

    def _shared_segments(self, block: _Block) -> _Segments:
        shared = deserialize_tables(block.shared).sort_by("anchor")
        segments = self._segments(block)
        is_shared, shared_idx = find(shared["anchor"].to_numpy(), segments.anchors)
        starts, n_windows, anchors = (column[is_shared] for column in segments)
        is_hot = shared["is_crowded"].to_numpy()[shared_idx]

        parts = [(starts[~is_hot], n_windows[~is_hot], anchors[~is_hot])]
        hot_windows = concat_ranges(starts[is_hot], n_windows[is_hot])
        for offset, content in self._steps(block):
            chunk_windows = hot_windows[
                slice(*np.searchsorted(hot_windows, [offset, offset + STEP_BYTES]))
            ]
            if len(chunk_windows):
                hashes = rolling_hashes(content, self.length)[chunk_windows - offset]
                parts.append(
                    (
                        chunk_windows,
                        np.ones_like(chunk_windows),
                        self._as_anchors(hashes),
                    )
                )
        return _Segments(*map(np.concatenate, zip(*parts)))

    def _candidates(self, block: _Block) -> _Candidates:
        segments = self._shared_segments(block)
        sizes = segments.windows + self.length - 1
        texts = pa.concat_arrays(
            to_binary_array(
                block.content[concat_ranges(segments.starts[chunk], sizes[chunk])],
                sizes_to_offsets(sizes[chunk]),
            )
            for chunk in batch_slices(sizes_to_offsets(sizes), STEP_BYTES)
        ).dictionary_encode()
        entry_idx = texts.indices.to_numpy()
        ranks = block.doc_ids.fill_null(NULL_ID_RANK).to_numpy()
        ranks = ranks[block.documents_at(segments.starts)]

        order = np.lexsort([ranks, entry_idx])
        earliest_idx = order[run_start_mask(entry_idx[order])]
        distinct = pa.table(
            {"entry": entry_idx, "anchor": segments.anchors, "rank": ranks}
        )
        distinct = distinct.take(earliest_idx).append_column("text", texts.dictionary)
        return _Candidates(segments, ranks, entry_idx, distinct)

    def _earlier(self, segments: pa.Table) -> np.ndarray:
        """Return a bitmask per segment of the windows also found in a segment of smaller rank."""
        content, offsets = to_ragged_bytes(segments["text"])
        suffixes = sort_suffixes(content, offsets, self.length)
        segment_idx = parent_indices(np.diff(offsets))[suffixes]
        windows = sliding_window_view(content, self.length)[suffixes]
        is_run_start = run_start_mask(windows.view(f"S{self.length}").ravel())
        ranks = segments["rank"].to_numpy()[segment_idx]
        is_seen = (
            ranks
            > np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        )

        bits = np.zeros((len(segments), SEGMENT_WINDOWS), bool)
        bits[segment_idx, suffixes - offsets[segment_idx]] = is_seen
        return np.packbits(bits, bitorder="little").view("<u8")

    def _repeated_windows(self, block: _Block) -> np.ndarray:
        """Return the sorted offsets of windows that occur in an earlier document in any block."""
        segments, ranks, entry_idx, distinct = self._candidates(block)
        masks = np.zeros(len(distinct), "<u8")
        if block.seen:
            seen = deserialize_tables(block.seen)
            masks[seen["entry"].to_numpy()] = seen["mask"].to_numpy()
        bits = np.unpackbits(masks[entry_idx].view(np.uint8), bitorder="little")
        bits = bits.view(bool).reshape(-1, SEGMENT_WINDOWS)
        is_duplicate = ranks > distinct["rank"].to_numpy()[entry_idx]
        bits[is_duplicate] = (
            np.arange(SEGMENT_WINDOWS) < segments.windows[is_duplicate, None]
        )
        segment_idx, window_idx = np.nonzero(bits)
        return np.sort(segments.starts[segment_idx] + window_idx)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(
    block: _Block, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build the block's ``RESULT_SCHEMA`` rows from its sorted spans and their document indices."""
    sizes = np.diff(block.bounds)
    doc_starts = block.bounds[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(sizes)))

    run_lengths = np.diff(
        np.ravel([starts, ends], "F"), prepend=0, append=len(block.content)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = to_binary_array(
        block.content[keep_mask],
        block.bounds - sizes_to_offsets(ends - starts)[span_offsets],
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": deduplicated.cast(pa.binary()),
        }
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate byte and span counts, and a digest of the remaining text."""
    return remove_repeated_spans(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
