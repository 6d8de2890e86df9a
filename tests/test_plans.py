"""Test query plan properties that determine whether a job scales to a large cluster."""

import re

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from purlin.operators.enforce import parse_first_pass
from purlin.operators.staging import stage, with_repairs
from purlin.plans.audit.keys import foreign_key_audit
from purlin.plans.discovery.structure import write_derived_tables
from purlin.plans.geometry.placement import obstruction_planes
from purlin.plans.ingest.load import load
from purlin.plans.ingest.monthly import MonthlyDocuments
from purlin.schema import DOCUMENT_SCHEMA
from purlin.sources.datasets import archive, table
from purlin.sources.documents import LandedDocuments
from purlin.tables import PENETRATION_TABLE, TABLES, TABLES_WITH_LINEAGE
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.events import profile_action
from tests.support.samples import document, create_files_df


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "100000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_table_scan_prunes_unused_nested_fields(spark, given_dir, plan_of):
    plan = plan_of(PENETRATION_TABLE.build(archive(spark, given_dir)))
    leaf_fields = re.findall(
        r"(\w+):(?:bigint|double|string)", plan.partition("ReadSchema")[2]
    )
    assert sorted(leaf_fields) == ["id", "id", "obstructionId", "windingDirection"]


def test_tables_shuffle_only_to_deduplicate_and_use_partial_aggregation(
    spark, given_dir, plan_of
):
    documents = archive(spark, given_dir)
    for spec in (*TABLES, *TABLES_WITH_LINEAGE):
        operators = re.findall("HashAggregate|Exchange", plan_of(spec.build(documents)))
        dedup_operators = ["HashAggregate", "Exchange", "HashAggregate"]
        assert operators == (dedup_operators if spec.merges_equal_rows else [])


def test_flattening_does_not_copy_parent_structs_into_child_rows(
    spark, given_dir, plan_of
):
    documents = table(spark, given_dir, "site_models")
    for spec in TABLES_WITH_LINEAGE[1:]:
        passthrough_columns = re.findall(
            r"Generate posexplode\S+, \[(.*?)]", plan_of(spec.build(documents))
        )
        assert len(passthrough_columns) == len(spec.level.chain)
        assert (
            set(re.findall(r"(\w+)#", " ".join(passthrough_columns)))
            <= spec.columns.keys()
        )


def test_staging_has_no_shuffle_and_one_python_eval(spark, given_dir, plan_of):
    plan = plan_of(stage(table(spark, given_dir, "roof_files"), schema=DOCUMENT_SCHEMA))
    assert re.findall(r"Exchange|\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_file_name_filter_is_pushed_down_and_repairs_run_once(
    spark, given_dir, plan_of
):
    plan = plan_of(
        PENETRATION_TABLE.build(LandedDocuments(table(spark, given_dir, "roof_files")))
    )
    assert "StringEndsWith(file_name,.json)" in plan
    assert plan.count("regexp_replace(lambda so_far") == 1


def test_monthly_reload_pushes_down_month_filter(spark, given_dir, plan_of):
    documents = MonthlyDocuments(archive(spark, given_dir), only=["2023-04"])
    assert "StringStartsWith(date_created,2023-04)" in plan_of(
        PENETRATION_TABLE.build(documents)
    )


def test_obstruction_planes_uses_one_scan_and_no_shuffle(spark, given_dir, plan_of):
    plan = plan_of(obstruction_planes(spark, given_dir))
    assert re.findall("FileScan|Exchange", plan) == ["FileScan"]


def test_foreign_key_audit_builds_each_table_once(spark, given_dir, plan_of):
    assert plan_of(foreign_key_audit(spark, given_dir)).count("FileScan") == len(TABLES)


def test_derived_tables_are_written_without_buffering_rows(spark, given_dir, tmp_path):
    files_df = table(spark, given_dir, "roof_files")
    profile = profile_action(
        spark, lambda: write_derived_tables(files_df, str(tmp_path)), tmp_path / "log"
    )
    assert "WriteFiles" in profile.operators() and not {"Sort", "Exchange"} & set(
        profile.operators()
    )
    assert {task["Peak Execution Memory"] for task in profile.tasks()} == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_only_documents_the_jvm_could_misparse_fall_back_to_python(spark):
    # Synthetic test data; "{" is a deliberately truncated file.
    texts = {
        "clean.json": document(),
        "mistyped.json": document("seven"),
        "bad_element.json": document(buildings=[7]),
        "repeated.json": '{"id": 7, "id": "seven"}',
        "respelled.json": '{"version": 1.50}',
        "dotted.json": document(version="3.1"),
        "bracketed.json": document(version='[beta] "version": 2'),
        "cut.json": "{",
    }
    parsed_df = parse_first_pass(
        with_repairs(create_files_df(spark, texts)), DOCUMENT_SCHEMA
    )
    fallback_df = parsed_df.filter("_is_doubtful").select("file_name")
    assert_same_rows(
        fallback_df, zip(["bad_element.json", "repeated.json", "respelled.json"])
    )


def test_load_writes_rows_exactly_once_when_tasks_are_retried(
    spark, tmp_path, settings
):
    def fail_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and any(
            "last" in t for t in texts.to_pylist()
        ):
            raise OSError("made-up failure")
        return texts

    models = [document(i, version="last" if i % 5 == 4 else "v1") for i in range(20)]
    files_df = create_files_df(
        spark, {f"{model['id']}.json": model for model in models}
    )
    flaky_df = files_df.withColumn(
        "file_text", F.arrow_udf(fail_first_attempt, "string")("file_text")
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = load(
            spark, flaky_df, f"{tmp_path}/staging", f"{tmp_path}/out", tables=TABLES[:2]
        )
    for name, df in result.tables.items():
        assert_same_rows(df, plain.build_output_tables(models)[name])
