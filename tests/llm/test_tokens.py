"""Tests for tiktoken parity, lossless round trips, and incremental edits versus full re-encoding."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purlin.llm import tokens
from purlin.llm.bpe import EMPTY_TABLE, Tokenizer
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# The pre-tokenization regex published with the GPT-2 vocabulary.
GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BYTE_RANKS = {bytes([code]): code for code in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"' \n\tlresa1.é日🙂\0\x1c\x85", "the", "  ", "ing", "'ll", "<|endoftext|>"]
    ),
    max_size=16,
).map("".join)


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": GPT2_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_tiktoken_encoder(
        {token: n for n, token in enumerate(tokenizer.token_bytes.to_pylist())}
    )


def build_token_table(tokenizer, text: str):
    return tokenizer.edit("", EMPTY_TABLE, 0, 0, text)


@search(deadline=None, database=None, max_examples=500)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)))
def test_encoding_matches_tiktoken(tokenizer, expected_ids, text):
    assert tokenizer.token_ids(
        build_token_table(tokenizer, text).last_tokens
    ) == expected_ids(text)


@search(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", max_size=40),
)
def test_supports_arbitrary_vocabularies_with_unreachable_tokens(extra_tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + n for n, token in enumerate(extra_tokens)
    }
    tokenizer, table = Tokenizer(ranks), EMPTY_TABLE
    for end, char in enumerate(text):
        table = tokenizer.edit(text[:end], table, end, end, char)
    assert tokenizer.token_ids(table.last_tokens) == build_tiktoken_encoder(ranks)(text)


@search(deadline=None, database=None, max_examples=2000)
@given(
    prefix=EDGE_CASE_TEXT_STRATEGY,
    old=EDGE_CASE_TEXT_STRATEGY,
    new=EDGE_CASE_TEXT_STRATEGY,
    suffix=EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_reencoding(tokenizer, prefix, old, new, suffix):
    text = prefix + old + suffix
    edited_table = tokenizer.edit(
        text, build_token_table(tokenizer, text), len(prefix), len(prefix + old), new
    )
    assert edited_table == build_token_table(tokenizer, prefix + new + suffix)


def test_edit_reencodes_only_nearby_pieces(tokenizer, monkeypatch):
    text = generate_text(random.Random(0), 2000)
    encoded_pieces = []
    table = build_token_table(tokenizer, text)
    original_last_tokens = tokenizer.last_tokens

    def spy_last_tokens(piece, cached_tokens):
        encoded_pieces.append(piece)
        return original_last_tokens(piece, cached_tokens)

    monkeypatch.setattr(tokenizer, "last_tokens", spy_last_tokens)
    tokenizer.edit(text, table, 5000, 5003, "x y")
    assert len(encoded_pieces) <= 5


def test_round_trip_preserves_edge_case_and_very_long_texts(
    spark, tokenizer, expected_ids
):
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, (1, generate_text(rng, 200_000))]
    rows += [(2, generate_text(rng, 4000).replace(" ", "")), (3, "=" * 9000)]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
        "token_ids", F.lit("stale")
    )
    result_df = tokens.decode(tokens.encode(docs_df, tokenizer), tokenizer)
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert tokens.decode(
        tokens.encode(docs_df.limit(0), tokenizer), tokenizer
    ).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_id_lists = [[104, 255], [], None, [104, None], [-1], [256], [104, 258]]
    encoded_df = spark.createDataFrame(zip(token_id_lists), "token_ids array<int>")
    decoded_df = tokens.decode(encoded_df, Tokenizer(BYTE_RANKS | {b"ab": 257})).select(
        "decoded"
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"h\xff", b"", *[None] * 5]


def test_stored_token_tables_support_appends_and_edits(
    spark, tokenizer, expected_ids, tmp_path
):
    docs_df = create_corpus_df(spark, [(1, "they'r"), (2, None), (3, "an unbeliev")])
    tokens.encode_for_editing(docs_df, tokenizer).write.parquet(f"{tmp_path}/tables")
    edited_df = tokens.append_text(
        spark.read.parquet(f"{tmp_path}/tables"), tokenizer, F.lit("e")
    )
    edited_df = tokens.replace_text(
        edited_df, tokenizer, F.lit(-3), F.col("doc_id"), F.lit("🙂 ")
    )
    expected_texts = ["🙂 hey're", "🙂 ", "🙂 unbelieve"]
    assert_same_rows(
        edited_df.select("text", "token_ids"),
        [(t, expected_ids(t)) for t in expected_texts],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_round_trip_preserves_given_documents(
    spark, given_dir, given_documents, expected_ids
):
    def build_expected_row(doc: dict) -> tuple:
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = tokens.token_round_trip(spark, given_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert_same_rows(result_df, map(build_expected_row, given_documents))
