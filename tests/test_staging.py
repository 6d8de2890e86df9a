"""Test validation, repair and schema enforcement on synthetic, deliberately corrupted JSON."""

import json

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search
from hypothesis import strategies as st

from purlin.operators.census import count_paths
from purlin.operators.coercion import coerce_numbers
from purlin.operators.departures import detect_key_drift, find_type_mismatches
from purlin.operators.enforce import enforce_schema
from purlin.operators.repair import rename_key, unquote_number
from purlin.operators.splitting import split_into_tables
from purlin.operators.staging import (
    find_malformed_files,
    stage,
    stage_well_formed_files,
)
from purlin.plans.ingest.load import load_table
from purlin.schema import DOCUMENT_SCHEMA
from purlin.tables import ROOF_TABLE
from tests.support import plain, samples
from tests.support.compare import collect_records
from tests.support.samples import create_files_df


def stage_files_by_name(spark, texts, **options) -> dict[str, dict]:
    staged_df = stage(create_files_df(spark, texts), **options)
    return {row["file_name"]: row for row in collect_records(staged_df)}


@pytest.mark.parametrize("schema", [None, DOCUMENT_SCHEMA], ids=["untyped", "typed"])
def test_malformed_files_are_skipped_with_reason(spark, schema):
    texts = {
        f"{reason}.{i}.json": text
        for reason, examples in samples.MALFORMED.items()
        for i, text in enumerate(examples)
    }
    for name, row in stage_files_by_name(spark, texts, schema=schema).items():
        assert (row["status"], row["reason"]) == ("skipped", name.split(".")[0]), texts[
            name
        ]
        assert (
            row["detail"] and row["staged_name"] is None and row["staged_text"] is None
        )


def test_status_and_staged_name(spark):
    repairable_text = '{"id": "33"}'
    texts = {"a.v2.json": repairable_text, "b.v2.json": "{}", "c.JSON": repairable_text}
    texts |= {"d.json": None, "e.txt": None}
    outcomes = {
        n: (r["status"], r["staged_name"])
        for n, r in stage_files_by_name(spark, texts).items()
    }
    assert outcomes == {
        "a.v2.json": ("fixed", "a_fixed.json"),
        "b.v2.json": ("staged", "b.v2.json"),
        "c.JSON": ("ignored", None),
        "d.json": ("removed", None),
        "e.txt": ("ignored", None),
    }


def test_error_position_refers_to_original_text(spark):
    text = '{"id": "33", "x": oops}'
    detail = stage_files_by_name(spark, {"a.json": text})["a.json"]["detail"]
    assert f"char {text.index('oops')}" in detail


def test_staging_deduplicates_keys_and_preserves_numeric_precision(spark):
    text = '{"mountingPlanes": null,\n "mountingPlaness": [0.12345678901234567890123, 1e999]}'
    staged_text = stage_files_by_name(spark, {"a.json": text})["a.json"]["staged_text"]
    assert staged_text == '{"mountingPlanes":[0.12345678901234567890123,1e999]}'


EXTREME_MEMBERS = {
    "deep": '"a":' + "[" * 2100 + "]" * 2100,
    "deeper": '"a":' + '[{"b":' * 30_000 + '["]", 1.50]' + "}]" * 30_000,
    "digits": '"a":' + "9" * 4100,
    "more_digits": '"a":[-' + "9" * 50_000 + ",0." + "1" * 50_000 + "]",
    "key": '"' + "k\\\\" * 60_000 + '":0',
    "surrogate": '"a":0,"a":"\\ud800"',
}


def test_valid_json_is_accepted_regardless_of_size_or_depth(spark, tmp_path):
    suffixes = {
        "clean": '"id":33',
        "faulty": '"id":7,"id":"33"',
        "odd": '"id":33,"version":[1.50]',
    }
    texts = {
        f"{name}_{kind}.json": f"{{{member},{suffix}}}"
        for name, member in EXTREME_MEMBERS.items()
        for kind, suffix in suffixes.items()
    }
    files_df = create_files_df(spark, texts)
    typed_df = enforce_schema(stage_well_formed_files(files_df), DOCUMENT_SCHEMA)
    assert dict(typed_df.select("file_name", "document.id").collect()) == dict.fromkeys(
        texts, 33
    )
    assert load_table(files_df, ROOF_TABLE, str(tmp_path)).filter(
        "roof_id = 33"
    ).count() == len(texts)
    assert find_malformed_files(files_df).isEmpty()


def test_extreme_values_are_cast_to_declared_types(spark):
    members = [
        EXTREME_MEMBERS[name] for name in ("deep", "deeper", "more_digits", "key")
    ]
    overflow_fields = '"id":%s,"siteModel":{"northVector":{"x":%s}}' % (
        "9" * 5000,
        "9" * 5000,
    )
    texts = {
        f"{i}.json": f'{{"version":{{{m}}},{overflow_fields}}}'
        for i, m in enumerate(members)
    }
    for member, row in zip(
        members, stage_files_by_name(spark, texts, schema=DOCUMENT_SCHEMA).values()
    ):
        assert row["document"]["version"] == "{" + member.replace(" ", "") + "}"
        assert row["document"]["id"] is None
        assert row["document"]["siteModel"]["northVector"]["x"] == float("inf")


def test_syntax_errors_are_detected_in_extreme_documents(spark):
    invalid_suffixes = [",}", ',"b":NaN}', ',"b":"\\x"}', ',"b":"\t"}', ',"b":"\\u12"}']
    invalid_suffixes += ['} ""', "]", ',"b":"}']
    texts = {
        f"{name}{i}.json": "{" + member + suffix
        for name, member in EXTREME_MEMBERS.items()
        for i, suffix in enumerate(invalid_suffixes)
    }
    assert {row["reason"] for row in stage_files_by_name(spark, texts).values()} == {
        "syntax"
    }


def test_python_traversal_jobs_handle_extreme_documents(spark):
    members = [member for name, member in EXTREME_MEMBERS.items() if name != "deeper"]
    texts = {f"{i}.json": f'{{{member},"id":"7"}}' for i, member in enumerate(members)}
    staged_df = stage_well_formed_files(create_files_df(spark, texts))
    assert count_paths(staged_df).filter("path = 'id'").first().file_count == len(texts)
    for df in (
        detect_key_drift(staged_df).filter("drift = 'undeclared'"),
        find_type_mismatches(staged_df),
        coerce_numbers(staged_df).filter("coerced_at = array('id')"),
        split_into_tables(staged_df).filter("texts.id = '7'"),
    ):
        assert df.count() == len(texts)


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_edge_case_parsing_is_independent_of_partial_results_setting(
    spark, settings, partial_results
):
    texts = {f"{i}.json": text for i, text in enumerate(samples.EDGE_CASE_JSON)}
    with settings({"spark.sql.json.enablePartialResults": partial_results}):
        staged = stage_files_by_name(spark, texts, schema=DOCUMENT_SCHEMA)
    for name, text in texts.items():
        assert staged[name]["document"] == plain.File(name, text).model, text


def test_custom_rules_replace_default_rules(spark):
    rules = [
        rename_key("typo", "centriod", "centroid"),
        unquote_number("low", "höhe", "-1.5e3"),
    ]
    text = '{"centriod": {"h\\u00F6he": "-1.5e3"}, "höhe": "-1x5e3", "id": "33"}'
    row = stage_files_by_name(spark, {"a.json": text}, rules=rules)["a.json"]
    assert json.loads(row["staged_text"]) == {
        "centroid": {"höhe": -1500.0},
        "höhe": "-1x5e3",
        "id": "33",
    }
    assert [repair["rule_name"] for repair in row["repairs"]] == ["typo", "low"]


def test_unsafe_rules_are_rejected():
    with pytest.raises(ValueError, match="key must be a word"):
        rename_key("punctuation", ",", "comma")
    with pytest.raises(ValueError, match="not a JSON number"):
        unquote_number("not_a_number", "id", "033")


_SCALARS = st.one_of(
    st.sampled_from(
        ["null", "true", '"33"', '"357.0"', '""', '"NaN"', "3.0", "1e2", "-0.0"]
    ),
    st.builds(
        json.dumps, st.integers() | st.floats(allow_nan=False, allow_infinity=False)
    ),
    st.builds(json.dumps, st.text(max_size=6), ensure_ascii=st.booleans()),
)


def _json_objects(keys, values):
    members = st.lists(st.tuples(st.sampled_from(keys), values), max_size=5)
    return members.map(
        lambda pairs: "{" + ",".join(f'"{k}" :\n{v}' for k, v in pairs) + "}"
    )


def _json_arrays(values):
    return st.lists(values, max_size=3).map(lambda items: f"[{', '.join(items)}]")


_KEYS = [
    "id",
    "azimuthAngle",
    "roofMaterialType",
    "centroid",
    "x",
    "penetrations",
    "other",
]
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: _json_objects(_KEYS, inner) | _json_arrays(inner),
    max_leaves=8,
)
_BUILDINGS = _json_objects(
    ["mountingPlanes", "mountingPlaness"], _json_arrays(_json_objects(_KEYS, _VALUES))
)
_DOCUMENTS = _json_arrays(_BUILDINGS | _VALUES).map(
    '{{"siteModel": {{"buildings": {}}}}}'.format
)


@st.composite
def _json_texts(draw):
    text = draw(_DOCUMENTS | _json_objects(["id", "version", "siteModel"], _VALUES))
    if draw(st.integers(0, 3)):
        return text
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset] + draw(st.sampled_from(["", *'",:]}\\0 '])) + text[offset + 1 :]
    )


@search(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(_json_texts(), min_size=30, max_size=40))
def test_parsing_matches_python_reference_implementation(spark, texts):
    files_df = create_files_df(
        spark, {f"{i}.json": text for i, text in enumerate(texts)}
    )
    for row in collect_records(enforce_schema(stage(files_df), DOCUMENT_SCHEMA)):
        expected = plain.File(row["file_name"], row["file_text"])
        assert row["status"] == expected.status
        if expected.staged_name:
            assert plain.parse(row["staged_text"]) == expected.repaired
            assert sum(repair["hit_count"] for repair in row["repairs"]) == len(
                expected.faults
            )
            assert row["document"] == expected.model or _has_unpaired_surrogate(
                expected.model
            )


def _has_unpaired_surrogate(value) -> bool:
    """Check for surrogates left unpaired by corruption, which a UTF-8 column cannot store."""
    return any(
        "\ud800" <= char <= "\udfff" for char in json.dumps(value, ensure_ascii=False)
    )
