"""Test CSV and Parquet output, change logs, and the shared working directory."""

import csv
import itertools
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from purlin.operators.staging import stage_well_formed_files
from purlin.plans.discovery import drift, exemplar, structure
from purlin.plans.ingest.monthly import MonthlyDocuments, write_monthly_partitions
from purlin.plans.ingest.publish import append_documents
from purlin.schema import TYPED_DOCUMENT_SCHEMA
from purlin.sources import change_log
from purlin.sources.change_log import ChangeLog
from purlin.sources.csv_tables import write_csv
from purlin.sources.datasets import table
from purlin.sources.documents import StagedDocuments
from purlin.tables import PLANE_TABLE
from purlin.workspace import new_temp_path, get_shared_dir
from tests.support.compare import assert_same_rows
from tests.support.events import profile_action
from tests.support.samples import (
    EDGE_CASE_STRINGS,
    make_archive_row,
    document,
    create_files_df,
)


def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path):
    char_combinations = (
        "".join(chars) for chars in itertools.product('",\\\r\n \x00#a', repeat=3)
    )
    texts = [None, *EDGE_CASE_STRINGS, *char_combinations]
    numbers = itertools.cycle(
        [None, 0.1, -1e-320, 1.7976931348623157e308, math.nan, -math.inf]
    )
    rows = [(text, i, next(numbers), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "first string, at long, number double, last string"
    )

    assert_same_rows(write_csv(df, str(tmp_path), "t", single_file=True), rows)
    (part_file,) = tmp_path.glob("t/*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        actual = {
            int(record["at"]): record["last"] for record in csv.DictReader(csv_file)
        }
    assert actual == {i: text or "" for i, text in enumerate(texts)}


def test_csv_distinguishes_null_from_empty_string_and_always_writes_header(
    spark, tmp_path
):
    df = spark.createDataFrame([(None, "", "None")], "a string, b string, c string")
    write_csv(df, str(tmp_path), "t", single_file=True)
    assert [part_file.read_text() for part_file in tmp_path.glob("t/*.csv")] == [
        'a,b,c\n,"",None\n'
    ]
    assert write_csv(df.filter("a = 'x'").distinct(), str(tmp_path), "t").count() == 0
    assert [part_file.read_text() for part_file in tmp_path.glob("t/*.csv")] == [
        "a,b,c\n"
    ]


def test_write_csv_modifies_only_the_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_csv(spark.range(1), str(tmp_path), "t")
    for name in ("", ".", "..", "t/.."):
        with pytest.raises(ValueError, match="table name"):
            write_csv(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_reload_overwrites_only_month_partitions_in_input(spark, tmp_path):
    def publish(**timestamps: str):
        rows = [
            make_archive_row(name, document(created=timestamp))
            for name, timestamp in timestamps.items()
        ]
        documents = MonthlyDocuments(spark.createDataFrame(rows, TYPED_DOCUMENT_SCHEMA))
        return write_monthly_partitions(documents, str(tmp_path), [PLANE_TABLE])[
            PLANE_TABLE.name
        ]

    publish(
        a="2023-01-31T23:59:59Z", b="2023-02-01T00:00:00Z", c="2023-02-30T00:00:00Z"
    )
    january_files = list(tmp_path.glob("*/created_month=2023-01/*.parquet"))
    stored_df = publish(d="2023-02-10T00:00:00Z")
    assert_same_rows(
        stored_df.groupBy("source_file_name", "created_month").count(),
        [("a", "2023-01", 2), ("d", "2023-02", 2), ("c", "unknown", 2)],
    )
    assert (
        list(tmp_path.glob("*/created_month=2023-01/*.parquet")) == january_files != []
    )


def test_reload_clears_partition_when_month_produces_no_rows(spark, tmp_path):
    def publish(**models: dict):
        rows = [make_archive_row(name, model) for name, model in models.items()]
        documents = MonthlyDocuments(spark.createDataFrame(rows, TYPED_DOCUMENT_SCHEMA))
        return write_monthly_partitions(documents, str(tmp_path), [PLANE_TABLE])[
            PLANE_TABLE.name
        ]

    publish(a=document(), b=document(created=None))
    stored_df = publish(a=document(buildings=[]))
    assert_same_rows(stored_df.groupBy("created_month").count(), [("unknown", 2)])


def test_landed_and_archived_documents_have_same_schema(spark, make_data_dir, tmp_path):
    data_dir = make_data_dir(site_models=[make_archive_row("a.json", document())])
    landed = StagedDocuments(
        stage_well_formed_files(create_files_df(spark, {"a.json": document()}))
    )
    sources = {
        "landing": landed.typed(),
        "archive": table(spark, data_dir, "site_models"),
    }
    append_documents(sources, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/documents").drop("origin")
    assert stored_df.schema == TYPED_DOCUMENT_SCHEMA
    first, second = stored_df.collect()
    assert first == second


def test_saved_exemplar_schema_can_be_loaded_and_enforced(spark, tmp_path):
    texts = {
        "best.json": {"id": "33", "on": True, "xs": [1.5]},
        "b.json": {"on": 1, "xs": [1, "a"]},
    }
    files_df = create_files_df(spark, texts)
    path = f"{tmp_path}/schema.json"
    exemplar.save_schema(
        spark, exemplar.infer_exemplar_schema(files_df, "best.json"), path
    )
    typed_df = exemplar.read_with_schema(files_df, exemplar.load_schema(spark, path))
    assert_same_rows(
        typed_df.select("file_name", "document.*"),
        [("best.json", 33, True, [1.5]), ("b.json", None, None, [1.0, None])],
    )


def test_exemplar_keys_are_not_interpreted_as_sql(spark):
    model = {
        "it's": "a",
        "${env:HOME}": 1,
        "back\\": [2],
        "`": {"select": "b"},
        "A": 3,
        "a": 4,
    }
    files_df = create_files_df(spark, {"odd.json": model})
    typed_df = exemplar.read_with_schema(
        files_df, exemplar.infer_exemplar_schema(files_df, "odd.json")
    )
    assert typed_df.first().document.asDict(recursive=True) == model


def test_derived_tables_are_typed_and_keyed_by_array_positions(spark, tmp_path):
    fences = [
        {"size": {"m": 2.5}, "posts": [7, None]},
        None,
        {"gate": True, "posts": [8]},
    ]
    files_df = create_files_df(spark, {"a.json": {"fences": fences}})
    structure.write_derived_tables(files_df, str(tmp_path))

    def read_table(path: str):
        return structure.read_derived_table(spark, str(tmp_path), path).drop(
            "file_name"
        )

    assert read_table("fences[]").columns == ["positions", "gate", "size.m"]
    assert_same_rows(
        read_table("fences[]"), [([0], None, 2.5), ([1], None, None), ([2], True, None)]
    )
    assert_same_rows(
        read_table("fences[].posts[]"), [([0, 0], 7), ([0, 1], None), ([2, 0], 8)]
    )
    assert_same_rows(read_table("$"), [([],)])


def test_derived_tables_preserve_dotted_keys_and_mixed_type_values(spark, tmp_path):
    mixed = [{"v": 1}, {"v": 2**70}, {"v": "x"}, {"v": [True]}]
    files_df = create_files_df(
        spark, {"a.json": {"a.b": 1, "a": {"b": 2}, "a\\": {"b": 3}, "m": mixed}}
    )
    written = structure.write_derived_tables(files_df, str(tmp_path))
    summary_df = structure.describe_derived_tables(written)
    assert summary_df.filter("table_path = '$'").first().column_names == [
        "a.b",
        "a\\.b",
    ]

    root_df = structure.read_derived_table(spark, str(tmp_path), "$").drop(
        "file_name", "positions"
    )
    assert root_df.first().asDict() == {"a\\.b": 1, "a.b": 2, "a\\\\.b": 3}
    values_df = structure.read_derived_table(spark, str(tmp_path), "m[]").select("v")
    assert_same_rows(values_df, zip(["1", str(2**70), "x", None]))


@pytest.mark.parametrize("lists", [2, structure.MAX_CONCURRENT_WRITERS + 5])
def test_derived_tables_handle_invalid_and_duplicate_files_at_any_table_count(
    spark, tmp_path, lists
):
    keys = [f"list{i}" for i in range(lists)]
    text = json.dumps(dict.fromkeys(keys, [7, None]))
    # Synthetic test data; "{" is a deliberately truncated file.
    invalid_rows = [
        (None, text),
        ("null.json", None),
        ("empty.json", ""),
        ("cut.json", "{"),
    ]
    rows = [("a.json", text), ("a.json", text), ("bare.json", "{}"), *invalid_rows]
    files_df = spark.createDataFrame(
        rows, "file_name string, file_text string"
    ).coalesce(1)

    written = structure.write_derived_tables(files_df, str(tmp_path))
    expected = [("$", None, 3, []), *((f"{key}[]", "$", 4, ["value"]) for key in keys)]
    assert_same_rows(structure.describe_derived_tables(written), expected)
    for key in (keys[0], keys[-1]):
        stored_df = structure.read_derived_table(spark, str(tmp_path), f"{key}[]")
        assert_same_rows(stored_df, [("a.json", [0], 7), ("a.json", [1], None)] * 2)


def test_drift_counts_file_once_when_two_keys_share_a_path(spark):
    files_df = create_files_df(
        spark, {"a.json": {"id": 1, "siteModel.foo": 1, "siteModel": {"foo": 2}}}
    )
    undeclared_df = drift.detect_drift_by_sender(files_df).filter(
        "drift = 'undeclared'"
    )
    assert_same_rows(undeclared_df.select("path", "file_count"), [("siteModel.foo", 1)])


def test_exemplar_schema_omits_paths_without_scalar_leaves(spark):
    files_df = create_files_df(spark, {"a.json": {"a": [{}], "b": [], "c": {"d": {}}}})
    schema_df = exemplar.describe_schema(
        spark, exemplar.infer_exemplar_schema(files_df, "a.json")
    )
    assert_same_rows(schema_df, [("b", "array"), ("b[]", "string")])


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    log = ChangeLog(spark, str(tmp_path), key="key", index="replaced")
    with log.commit(snapshot=True) as commit:
        commit.write(
            "rows",
            _create_df(spark, (1, "old"), (1, "older"), (2, "old"), (None, "keyless")),
        )
    return log


def _create_df(spark, *rows):
    return spark.createDataFrame(rows, "key long, value string")


def test_commit_upserts_and_deletes_by_key_and_compaction_preserves_rows(spark, log):
    before_df = log.read("rows")
    with log.commit() as commit:
        keys_df = spark.range(1, 3).toDF("key")
        commit.write_all({"replaced": keys_df, "rows": _create_df(spark, (1, "new"))})
    expected = [(1, "new"), (None, "keyless")]
    assert_same_rows(log.read("rows"), expected)
    assert before_df.count() == 4

    log.compact()
    assert (len(log.commits()), log.last_number()) == (1, 1)
    unused = sorted(Path(path).parent.name for path in log.unused_paths())
    assert unused == ["_commits", "_commits", "replaced", "rows", "rows"]
    assert_same_rows(log.read("rows"), expected)


def test_log_opens_own_tables_without_spark_job_and_matches_new_reader(
    spark, log, tmp_path
):
    assert not profile_action(spark, lambda: log.read("rows"), tmp_path / "_log").stages
    reader = ChangeLog(spark, log.root, log.key, log.index)
    assert log.read("rows").schema == reader.read("rows").schema
    assert_same_rows(log.read("rows"), reader.read("rows"))


def test_failed_commit_is_not_visible_to_readers(spark, log):
    with pytest.raises(OSError), log.commit() as commit:
        commit.write("replaced", spark.range(5).toDF("key"))
        raise OSError("made-up failure")
    assert log.read("rows").count() == 4 and not log.has("replaced")
    with log.commit() as commit:
        commit.write("rows", _create_df(spark, (3, "added")))
    assert log.read("rows").count() == 5


def test_merge_small_commits_preserves_upserts_and_files_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "COMMITS_PER_MERGE", 3)
    monkeypatch.setattr(change_log, "GRACE_SECONDS", 0)
    previous_log, log = (
        ChangeLog(spark, str(tmp_path), "key", "rows") for _ in range(2)
    )
    with previous_log.commit() as commit:
        commit.write(
            "rows", spark.range(5000).selectExpr("id AS key", "uuid() AS value")
        )
    for i in range(7):
        with (log if i else previous_log).commit() as commit:
            commit.write("rows", _create_df(spark, (i % 4, str(i))))
        log.merge_small_commits()

    assert_same_rows(log.read("rows").filter("key < 4"), enumerate("4563"))
    assert log.read("rows").count() == 5000 and len(log.commits()) <= 3
    assert {Path(path).name[:12] for path in log.unused_paths()} == {f"{1:012d}"}


def _mock_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_temp_paths_are_unique_and_under_checkpoint_dir():
    session = _mock_session("yarn", "hdfs:///shared/")
    assert new_temp_path(session, "load").startswith("hdfs:///shared/load-")
    assert new_temp_path(session, "load") != new_temp_path(session, "load")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_dir(_mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_mock_session("yarn", None))
