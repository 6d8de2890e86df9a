"""Tests for table maintenance with late-arriving, duplicate and conflicting changes."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from purlin.functions.values import finite
from purlin.plans.ingest.load import load
from purlin.plans.maintenance.incremental import IncrementalTables
from purlin.plans.maintenance.merge import PlaneTable, RoofTable
from purlin.plans.maintenance.rebuild import (
    build_nested_documents,
    write_rebuilt_documents,
)
from purlin.plans.maintenance.restage import IncrementalStagingArea
from purlin.schema import ROOT_COLUMNS
from purlin.sources.change_log import Commit
from purlin.sources.datasets import archive, read_loaded_tables, table
from purlin.tables import TABLES, TABLES_WITH_LINEAGE
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import (
    DELIVERY_COLUMNS,
    make_delivery_row,
    document,
    create_files_df,
    make_gable_building,
)

INITIAL_FILES = {
    "twin.json": document(1),
    "removed_twin.json": document(1),
    "spoiled.json": document(2, buildings=[make_gable_building(rise=1)]),
    "renamed.json": document("33"),
}
# Synthetic test data; "{" is an intentionally truncated file.
BATCHES = [
    [
        make_delivery_row(10, "removed_twin.json", None, hours=5),
        make_delivery_row(11, "spoiled.json", "{", hours=5),
        make_delivery_row(
            12,
            "renamed.json",
            document(4, buildings=[make_gable_building(rise=6)]),
            hours=-9000,
        ),
        make_delivery_row(13, "unknown.json", None, hours=5),
        make_delivery_row(14, "new.json", document(5), hours=5),
    ],
    [
        make_delivery_row(20, "removed_twin.json", document(6), hours=4),
        make_delivery_row(9, "unknown.json", document(7), hours=5),
        make_delivery_row(21, "new.json", document(8), hours=5),
    ],
]
FINAL_FILES = {
    "twin.json": document(1),
    "renamed.json": document(4, buildings=[make_gable_building(rise=6)]),
    "new.json": document(8),
}


@pytest.fixture
def batches(spark):
    """Return both batches followed by a replay of the first."""
    return [
        spark.createDataFrame(rows, DELIVERY_COLUMNS) for rows in (*BATCHES, BATCHES[0])
    ]


def test_incremental_tables_match_full_load_of_final_files(spark, batches, tmp_path):
    IncrementalTables(spark, str(tmp_path)).load(create_files_df(spark, INITIAL_FILES))
    tables = IncrementalTables(spark, str(tmp_path))
    for batch_df in batches:
        tables.apply(batch_df)

    files_per_commit = [
        spark.read.parquet(f"{tmp_path}/files/{c}").count()
        for c in tables.log.commits()
    ]
    assert files_per_commit == [4, 5, 1, 0]
    for spec, rows in zip(
        TABLES, plain.build_output_tables(FINAL_FILES.values()).values()
    ):
        assert_same_rows(tables.read(spec), rows)


def read_staged_documents(staging: IncrementalStagingArea) -> list[tuple]:
    staged_df = staging.outcomes().select("staged_name", "staged_text").dropna("all")
    return sorted((name, plain.parse(text)) for name, text in collect_rows(staged_df))


def test_restaging_writes_only_changed_files_and_leaves_no_stale_text(
    spark, batches, tmp_path
):
    staging = IncrementalStagingArea(spark, str(tmp_path))
    staging.stage(create_files_df(spark, INITIAL_FILES))
    for batch_df in batches:
        staging.restage(batch_df)

    assert read_staged_documents(staging) == sorted(FINAL_FILES.items())
    assert_same_rows(staging.documents().typed().select("roof_id"), [(1,), (4,), (8,)])
    files_per_commit = [
        spark.read.parquet(f"{tmp_path}/staged/{c}").count()
        for c in staging.log.commits()
    ]
    assert files_per_commit == [4, 5, 1, 0]


def test_failed_restaging_leaves_staging_area_unchanged(
    spark, batches, tmp_path, monkeypatch
):
    staging = IncrementalStagingArea(spark, str(tmp_path))
    staging.stage(create_files_df(spark, INITIAL_FILES))
    initial_documents = read_staged_documents(staging)
    original_write = Commit.write

    def fail_after_partial_write(commit, name, df):
        original_write(commit, name, df.limit(3))
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Commit, "write", fail_after_partial_write)
        staging.restage(batches[0])
    assert read_staged_documents(staging) == initial_documents
    staging.restage(batches[0].union(batches[1]))
    assert read_staged_documents(staging) == sorted(FINAL_FILES.items())


def test_rebuilt_documents_round_trip_to_source_rows(spark, data_dir, tmp_path):
    source_dfs = read_loaded_tables(spark, data_dir).values()
    rebuilt_df = write_rebuilt_documents(
        build_nested_documents(*source_dfs), str(tmp_path)
    )
    specs = [TABLES_WITH_LINEAGE[i] for i in (0, 1, 4)]
    specs = [replace(spec, cleans_null_tokens=False) for spec in specs]
    paths = (
        f"{tmp_path}/{name}" for name in ("rebuilt_files.parquet", "staging", "out")
    )
    reloaded_dfs = load(spark, *paths, tables=specs).tables.values()

    roofs_df, planes_df, edges_df = (df.distinct() for df in source_dfs)
    file_key = ["source_file_name"]
    plane_key = ["source_file_name", "mounting_plane_id"]
    winding_col = "polygon_exterior_ring_winding_direction"
    children_df = planes_df.select(*file_key, "roof_id").union(
        edges_df.select(*file_key, "roof_id")
    )
    min_ids_df = children_df.groupBy(file_key).agg(F.min("roof_id").alias("roof_id"))
    missing_planes_df = edges_df.select(plane_key).subtract(planes_df.select(plane_key))
    expected_dfs = [
        roofs_df.unionByName(
            min_ids_df.join(roofs_df, file_key, "anti"), allowMissingColumns=True
        ),
        planes_df.unionByName(missing_planes_df, allowMissingColumns=True).drop(
            "roof_id"
        ),
        edges_df.withColumn(
            winding_col, F.min(winding_col).over(Window.partitionBy(plane_key))
        ).drop("roof_id"),
    ]
    json_name = F.regexp_replace("source_file_name", r"(?<!\.json)\z", ".json")
    for actual_df, expected_df in zip(reloaded_dfs, expected_dfs):
        finite_cols = {
            name: finite(name)
            for name, dtype in expected_df.dtypes
            if dtype == "double"
        }
        actual_df = actual_df.withColumnsRenamed(ROOT_COLUMNS).select(
            expected_df.columns
        )
        assert_same_rows(
            actual_df,
            expected_df.withColumns(finite_cols | {"source_file_name": json_name}),
        )

    row_counts = [
        Counter(collect_rows(df.select(file_key)))
        for df in (roofs_df, *expected_dfs[1:])
    ]
    for name, *metadata, text in collect_rows(rebuilt_df):
        model = plain.parse(text)
        plane_ids = [plane["id"] for _, _, plane in plain.get_mounting_planes(model)]
        assert plane_ids == sorted(
            plane_ids, key=lambda plane_id: (plane_id is None, plane_id)
        )
        assert metadata == [model["id"], *(counts[name,] for counts in row_counts)]


def test_roof_merge_is_idempotent_and_retains_rejected_rows(spark, odd_dir, tmp_path):
    roof_table = RoofTable(spark, str(tmp_path))
    loaded_df = table(spark, odd_dir, "loaded_roofs")
    roof_table.create(loaded_df)
    roof_table.merge(archive(spark, odd_dir))
    first_run_rows = collect_rows(roof_table.read())
    roof_table.merge(archive(spark, odd_dir))

    assert_same_rows(roof_table.read(), first_run_rows)
    source_dfs = (loaded_df, table(spark, odd_dir, "site_models"))
    null_id_files = {
        r.source_file_name
        for df in source_dfs
        for r in df.collect()
        if r.roof_id is None
    }
    assert null_id_files
    assert_same_rows(
        roof_table.rejected().select("source_file_name"), zip(null_id_files)
    )


def test_plane_replacement_is_idempotent(spark, odd_dir, tmp_path):
    plane_table = PlaneTable(spark, str(tmp_path))
    plane_table.create(table(spark, odd_dir, "loaded_planes"))
    plane_table.replace_roofs(archive(spark, odd_dir))
    first_run_rows = collect_rows(plane_table.read())
    plane_table.replace_roofs(archive(spark, odd_dir))
    assert_same_rows(plane_table.read(), first_run_rows)
