"""End-to-end pipeline tests on a synthetic corpus with cases for each stage."""

import random

import corpus_pipeline
from purlin.llm import tokens
from purlin.workspace import materialize
from tests.llm.samples import create_corpus_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

COLUMNS = "doc_id long, text string, lang string"


def test_each_stage_removes_only_expected_rows(spark, data_folder):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 4)
    ]
    clean_rows += [
        (None, generate_text(rng, 50), None),
        (12, generate_text(rng, 100_000), "en"),
    ]
    benchmark_text = generate_text(rng, 30)
    removed_by_stage = [
        [(20, None, "en"), (21, "", None), (22, "404 ...", "de")],
        [(30, clean_rows[0][1].replace(" ", "", 5), "en"), clean_rows[1]],
        [(40, f"{clean_rows[2][1]} fin", "fr"), (41, clean_rows[3][1].upper(), "en")],
        [(50, f"{generate_text(rng, 300)} {benchmark_text}", "en")],
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, sum(removed_by_stage, clean_rows), COLUMNS)
    )
    data_dir = data_folder(
        benchmark=create_corpus_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        )
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    filtered_df = docs_df
    for stage_number, (_, stage) in enumerate(filter_stages, 1):
        filtered_df = materialize(stage(spark, filtered_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        expected = sum(removed_by_stage[stage_number:], clean_rows)
        assert_same_rows(filtered_df.select("doc_id", "text", "lang"), expected)

    decoded_df = tokens.decode(
        encode(spark, filtered_df, data_dir), tokens.default_tokenizer()
    )
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "string(decoded)", "lang"), clean_rows
    )


def test_empty_tables_produce_no_rows(spark, data_folder):
    benchmark_df = create_corpus_df(spark, [], "item_id long, text string")
    data_dir = data_folder(
        documents=create_corpus_df(spark, [], COLUMNS), benchmark=benchmark_df
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        result_df.columns == ["doc_id", "lang", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )


def test_all_stages_handle_invalid_utf8(spark, data_folder):
    # Deliberately corrupted: Spark allows arbitrary bytes in a string column.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'74686520FF') AS text, 'en' AS lang"
    )
    data_dir = data_folder(
        benchmark=create_corpus_df(spark, [(1, "an item")], "item_id long, text string")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    decoded = tokens.decode(docs_df, tokens.default_tokenizer()).first().decoded
    assert decoded.decode() == "the \N{REPLACEMENT CHARACTER}"
