"""Tests for language identification on held-out data and synthetic mixed-language texts."""

import random
import zlib

import pyarrow as pa
import pytest

from purlin.llm import language
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records

LABELLED_COLUMNS = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (lang, generate_text(rng, 300, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    invalid_examples = [(None, "no label"), ("xx", None), ("yy", "1234 ...")]
    return language.fit_language_model(
        create_corpus_df(spark, examples + invalid_examples, LABELLED_COLUMNS)
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def predict(model, *texts: str) -> list[dict]:
    return model.predict(pa.array(texts), penalty=20.0, most=4).to_pylist()


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("de", "en", "fr", "ru")


def test_detects_languages_and_shares_in_mixed_text(model):
    rng = random.Random(1)
    mixtures = [{"de": 400}, {"fr": 300, "en": 100}, {"en": 900, "ru": 200, "de": 100}]
    for word_counts in mixtures:
        segments = {
            lang: generate_text(rng, count, lang) for lang, count in word_counts.items()
        }
        text = " ".join(segments.values())
        (result,) = predict(model, text)
        assert [entry["lang"] for entry in result["languages"]] == list(word_counts)
        shares = [
            len(segment.encode()) / len(text.encode()) for segment in segments.values()
        ]
        assert [entry["share"] for entry in result["languages"]] == pytest.approx(
            shares, abs=0.03
        )
        assert result["score"] == pytest.approx(shares[0], abs=0.03)


def test_loanword_does_not_add_a_language(model):
    rng = random.Random(2)
    (result,) = predict(
        model, f"{generate_text(rng, 200)} schungkeit {generate_text(rng, 200)}"
    )
    assert result["languages"] == [{"lang": "en", "share": 1.0}]


def test_batch_predictions_match_individual_predictions(model):
    texts = ["é", "a", "st", "", "ung 12", generate_text(random.Random(3), 20, "fr")]
    assert predict(model, *texts) == [predict(model, text)[0] for text in texts]


def test_long_text_is_not_truncated(model):
    rng = random.Random(4)
    (result,) = predict(
        model, f"{generate_text(rng, 60_000)} {generate_text(rng, 120_000, 'de')}"
    )
    assert result["lang_pred"] == "de"


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (904, "12 + 3 = 🙂")])
    )
    predictions = collect_records(language.identify_languages(docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        if row["doc_id"] in (900, 901, 902, 904):
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1


def test_drops_texts_without_a_dominant_language(spark, model):
    rng = random.Random(5)
    mixed_text = " ".join(generate_text(rng, 100, lang) for lang in ("de", "en", "fr"))
    rows = [(1, generate_text(rng, 9)), (2, mixed_text), (3, None), (4, "7")]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    assert_same_rows(language.drop_unidentified(docs, model), docs.filter("doc_id = 1"))


def test_predicts_undetermined_without_training_data(spark):
    empty_model = language.fit_language_model(
        create_corpus_df(spark, [], LABELLED_COLUMNS)
    )
    assert predict(empty_model, "text") == [
        {"lang_pred": "und", "score": 0, "languages": []}
    ]
    assert language.identify_languages(
        create_corpus_df(spark, []), empty_model
    ).isEmpty()


def test_rejects_too_many_labels(spark):
    labelled = create_corpus_df(
        spark, [(str(n), "text") for n in range(3)], LABELLED_COLUMNS
    )
    with pytest.raises(ValueError, match="more than 2"):
        language.fit_language_model(labelled, max_languages=2)


def test_held_out_accuracy_on_sample_data(spark, given_dir, given_documents):
    predictions = language.predicted_languages(spark, given_dir)
    assert predictions.drop("languages").schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    pred_by_id = dict(
        predictions.filter("held_out").select("doc_id", "lang_pred").collect()
    )
    test_set = [doc for doc in given_documents if is_held_out(doc["doc_id"])]
    assert len(pred_by_id) == len(test_set)
    assert sum(
        pred_by_id[doc["doc_id"]] == doc["lang"] for doc in test_set
    ) >= 0.99 * len(test_set)


def test_held_out_labels_are_excluded_from_training(spark, data_folder):
    rows = [(n, "some text", "secret" if is_held_out(n) else "en") for n in range(20)]
    path = data_folder(
        documents=create_corpus_df(spark, rows, "doc_id long, text string, lang string")
    )
    result = (
        language.predicted_languages(spark, path)
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert_same_rows(result, [(False, "en"), (True, "en")])
