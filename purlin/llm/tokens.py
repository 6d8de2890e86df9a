"""Encode a corpus into token ids, decode it, and update encodings incrementally after edits.

Every operation is row-wise and needs no shuffle. The fixed-size vocabulary is broadcast.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purlin.llm import corpus
from purlin.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    batch_slices,
)
from purlin.llm.bpe import (
    EMPTY_TABLE,
    SPLIT_PATTERN,
    BoundedCache,
    PrefixTable,
    Tokenizer,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
IDS_PER_STEP = 2**18
PIECE_CACHE_BYTES = 128 * 2**20

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"packed_ids": pa.binary(), "decoded": pa.binary()})
PREFIX_TABLE_TYPE = pa.struct({name: TOKEN_IDS_TYPE for name in PrefixTable._fields})
EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "prefix_table": PREFIX_TABLE_TYPE,
        "token_ids": TOKEN_IDS_TYPE,
    }
)


def default_tokenizer(vocab_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``vocab_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``token_ids`` for the full text. Null or empty text gives an empty list.

    There are no special tokens: text that looks like one is encoded as ordinary text. All rows and
    other columns are preserved, so duplicate rows get identical ids and empty input stays empty.
    """
    return docs.withColumn(
        "token_ids", _encode_column(docs, tokenizer, lambda ids, _: ids, TOKEN_IDS_TYPE)
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``: the bytes of ``token_ids``, which may not be valid UTF-8.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(tokenizer.token_bytes)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = batch_slices(
            id_lists.offsets.to_numpy().astype(np.int64), IDS_PER_STEP
        )
        return pa.concat_arrays(
            [_decode(id_lists[chunk], token_bytes_bc.value) for chunk in chunks]
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``packed_ids`` and their ``decoded`` bytes in a single Python pass.

    The ids are little-endian 32-bit integers, the format that training data loaders read. Rows
    are handled as in ``encode``; both values are empty for null or empty text.
    """

    def pack_and_decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
        ids, offsets = _flatten_ids(id_lists)
        packed = to_binary_array(ids.astype("<u4"), offsets).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, _decode(id_lists, token_bytes)], ROUND_TRIP_TYPE.names
        )

    return corpus.with_struct_fields(
        docs,
        _encode_column(docs, tokenizer, pack_and_decode, ROUND_TRIP_TYPE),
        ROUND_TRIP_TYPE,
    )


def encode_for_editing(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like ``encode``, but also store the ``prefix_table`` needed for incremental edits.

    The table has one id per byte of text. Null text becomes an empty string.
    """
    null_table = F.lit(None).cast(from_arrow_type(PREFIX_TABLE_TYPE))
    return _apply_edits(
        docs,
        tokenizer,
        F.lit(""),
        null_table,
        F.lit(0),
        F.lit(0),
        corpus.sanitized_text(),
    )


def append_text(df: DataFrame, tokenizer: Tokenizer, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each text. The ids encode the combined text, not each part on its own."""
    end = F.length(corpus.text_or_empty())
    return replace_text(df, tokenizer, end, end, suffix)


def replace_text(
    df: DataFrame, tokenizer: Tokenizer, start: Column, end: Column, replacement: Column
) -> DataFrame:
    """Replace the code points in ``[start, end)`` in rows produced by ``encode_for_editing``.

    Updates ``text``, ``prefix_table`` and ``token_ids``, re-encoding only the bytes near the edit.
    Offsets are zero-based and clamped to the text. A null ``start`` defaults to 0, a null ``end``
    to ``start``, and a null ``replacement`` to an empty string. A row without a prefix table is
    encoded in full.
    """
    return _apply_edits(
        df, tokenizer, F.col("text"), F.col("prefix_table"), start, end, replacement
    )


def _encode_column(
    docs: DataFrame,
    tokenizer: Tokenizer,
    postprocess: Callable[[pa.ListArray, pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Return a column that encodes each slice of texts and applies ``postprocess`` to the ids.

    Pieces repeat often, so each worker caches their ids across tasks.
    """
    cache = BoundedCache(tokenizer.encode_piece, PIECE_CACHE_BYTES)
    state_bc = docs.sparkSession.sparkContext.broadcast((cache, tokenizer.token_bytes))

    @F.arrow_udf(from_arrow_type(return_type))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_cache, token_bytes = state_bc.value
        for texts in chain.from_iterable(map(corpus.text_slices, batches)):
            pretokenized = (
                SPLIT_PATTERN.findall(text, concurrent=False)
                for text in texts.to_pylist()
            )
            rows = [
                b"".join(map(worker_cache.__getitem__, pieces))
                for pieces in pretokenized
            ]
            offsets = sizes_to_offsets([len(row) // 4 for row in rows])
            id_lists = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(rows), np.int32)
            )
            yield postprocess(id_lists, token_bytes)

    return encode_udf(corpus.sanitized_text())


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids, offsets = _flatten_ids(id_lists)
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    content, token_offsets = to_ragged_bytes(tokens)
    unknown_idx = np.flatnonzero(tokens.is_null())
    is_null = (np.diff(np.searchsorted(unknown_idx, offsets)) > 0) | np.asarray(
        id_lists.is_null()
    )
    texts = to_binary_array(content, token_offsets[offsets]).cast(pa.binary())
    return texts.take(pa.array(np.arange(len(id_lists)), mask=is_null))


def _apply_edits(df: DataFrame, tokenizer: Tokenizer, *edit_cols: Column) -> DataFrame:
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf(from_arrow_type(EDIT_RESULT_TYPE))
    def edit_udf(*columns: pa.Array) -> pa.Array:
        results = (
            _edit_text(tokenizer_bc.value, *(cell.as_py() for cell in row))
            for row in zip(*columns)
        )
        return pa.concat_arrays(
            [pa.array([result], EDIT_RESULT_TYPE) for result in results]
        )

    return corpus.with_struct_fields(df, edit_udf(*edit_cols), EDIT_RESULT_TYPE)


def _edit_text(
    tokenizer: Tokenizer,
    text: str | None,
    stored_table: dict | None,
    start: int | None,
    end: int | None,
    replacement: str | None,
) -> tuple:
    text, replacement = text or "", replacement or ""
    table = (
        PrefixTable(**stored_table)
        if stored_table
        else tokenizer.edit("", EMPTY_TABLE, 0, 0, text)
    )
    start = min(max(start or 0, 0), len(text))
    end = min(max(end or 0, start), len(text))
    table = tokenizer.edit(text, table, start, end, replacement)
    return (
        text[:start] + replacement + text[end:],
        table,
        tokenizer.token_ids(table.last_tokens),
    )


def _flatten_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded bytes."""
    return encode_and_decode(
        corpus.documents(spark, data_dir), default_tokenizer()
    ).select(
        "doc_id",
        F.floor(F.octet_length("packed_ids") / 4).alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
