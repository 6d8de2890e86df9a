"""End-to-end tests for the load pipeline and its variants, from landing folders to output files."""

import csv
import json
import os
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from purlin import cli
from purlin.operators.staging import has_json_suffix, find_malformed_files
from purlin.plans.ingest import resume
from purlin.plans.ingest.gate import validate_and_stage_batches, build_rejection_notices
from purlin.plans.ingest.intake import stage_coerced
from purlin.plans.ingest.load import MalformedFilesError, load
from purlin.plans.ingest.pack import pack_folder
from purlin.plans.ingest.quarantine import Quarantine
from purlin.plans.ingest.salvage import salvage_planes
from purlin.sources.landing import read_folder, read_landing
from purlin.tables import TABLES, TABLES_WITH_LINEAGE
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records
from tests.support.samples import (
    DELIVERY_COLUMNS,
    make_delivery_row,
    document,
    create_files_df,
    make_gable_building,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create a landing folder of synthetic files, some intentionally corrupted."""
    folder = tmp_path / "landing"
    folder.mkdir()
    contents = {
        "roof 1.json": json.dumps(document(1), indent=2).encode(),
        "toit_é.v2.json": json.dumps(document(2)).replace("Planes", "Planess").encode(),
        "cut.json": json.dumps(document(3))[:500].encode(),
        "empty +%20.json": b"",
        "latin1.json": '{"version": "é"}'.encode("latin-1"),
        "notes.txt": json.dumps(document(4)).encode(),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return folder


def read_csv_records(folder: Path) -> list[dict]:
    records = []
    for part in folder.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return sorted(records, key=str)


def test_load_writes_eight_csv_tables(spark, landing, tmp_path):
    original_contents = {file.name: file.read_bytes() for file in landing.iterdir()}
    result = load(spark, str(landing), f"{tmp_path}/staging", f"{tmp_path}/out")

    expected = plain.build_output_tables([document(1), document(2)])
    assert sorted(folder.name for folder in (tmp_path / "out").iterdir()) == list(
        expected
    )
    for name, rows in expected.items():
        assert_same_rows(result.tables[name], rows)
        assert len(read_csv_records(tmp_path / "out" / name)) == len(rows) > 0
    assert_same_rows(
        result.skipped.select("file_name", "reason"),
        [
            ("cut.json", "syntax"),
            ("empty +%20.json", "empty"),
            ("latin1.json", "syntax"),
        ],
    )
    names_df = (
        spark.read.parquet(f"{tmp_path}/staging/staged")
        .select("source_file_name")
        .dropna()
    )
    assert_same_rows(names_df, [("roof 1.json",), ("toit_é_fixed.json",)])
    assert {
        file.name: file.read_bytes() for file in landing.iterdir()
    } == original_contents


def test_load_reads_only_top_level_files_regardless_of_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("purlin.sources.landing.FILES_PER_CHUNK", 3)
    folder = tmp_path / "in [1] %41 *"
    names = [
        "_draft.json",
        ".b.json",
        "r_2024-05-01T10:00.json",
        "d[1].json",
        "屋根\n{a,b}.json",
    ]
    other_paths = [os.fsdecode(b"\xff.json"), "day=1/x.json", "folder.json/y.json"]
    for roof_id, name in enumerate(names + other_paths):
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(json.dumps({"id": roof_id}))
    (folder / "empty.json").touch()

    paths = str(folder), f"{tmp_path}/staging", f"{tmp_path}/out"
    result = load(spark, *paths, tables=TABLES_WITH_LINEAGE[:1])
    roofs_df = result.tables["1_roof"].select("roof_id", "source_file_name")
    assert_same_rows(roofs_df, enumerate([*names, "\\xff.json"]))
    assert_same_rows(
        result.skipped.select("file_name", "reason"), [("empty.json", "empty")]
    )


def test_file_listing_is_materialized_instead_of_inlined_in_query_plan(
    spark, landing, capsys
):
    read_folder(spark, str(landing)).filter(has_json_suffix()).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" not in plan and "StringEndsWith(file_name,.json)" in plan
    assert plan.count("ArrowEvalPython") == 1


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{tmp_path}/missing")


def test_read_folder_supports_hadoop_filesystem_uris(spark, landing):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.test.link./landing", landing.as_uri())
    (landing / "_draft.json").write_text("{}")
    (landing / "day=1").mkdir()
    mounted_files, local_files = (
        dict(read_folder(session, folder).select("file_name", "file_text").collect())
        for folder in ("viewfs://test/landing", str(landing))
    )
    assert mounted_files.keys() >= {"_draft.json", "cut.json", "empty +%20.json"}
    assert mounted_files.items() <= local_files.items()


def test_packed_folder_preserves_bytes_and_reads_same_rows_as_source(
    spark, landing, tmp_path
):
    for _ in range(2):
        packed_df = pack_folder(spark, str(landing), str(tmp_path))
    contents = {file.name: file.read_bytes() for file in landing.glob("*.json")}
    assert_same_rows(
        packed_df.select("file_name", "content", "byte_count", "sha256", "well_formed"),
        [
            (
                name,
                content,
                len(content),
                sha256(content).hexdigest(),
                name.startswith(("r", "t")),
            )
            for name, content in contents.items()
        ],
    )
    replayed_df = read_landing(spark, f"{tmp_path}/raw_files.parquet")
    assert_same_rows(
        replayed_df, read_folder(spark, str(landing)).filter(has_json_suffix())
    )


def test_reload_overwrites_output_and_duplicate_file_adds_only_a_roof_row(
    spark, tmp_path
):
    def load_and_count_rows(contents: dict) -> list[int]:
        result = load(
            spark,
            create_files_df(spark, contents),
            f"{tmp_path}/staging",
            f"{tmp_path}/out",
        )
        return [row.row_count for row in result.summary().sort("table_name").collect()]

    counts_with_duplicate = load_and_count_rows(
        {"a.json": document(), "copy.json": document(), "bad.json": "{"}
    )
    single_file_counts = load_and_count_rows({"b.json": document()})
    assert single_file_counts == [1, 2, 1, 4, 8, 4, 2, 8]
    assert counts_with_duplicate == [2, *single_file_counts[1:]]


def test_lineage_prevents_deduplication_across_roofs(spark, tmp_path):
    files_df = create_files_df(spark, {"a.json": document(1), "b.json": document(2)})
    paths = f"{tmp_path}/staging", f"{tmp_path}/out"
    result = load(spark, files_df, *paths, tables=TABLES_WITH_LINEAGE)
    assert_same_rows(
        result.tables["3_building_mounting_plane_penetration"],
        [(0, 0, 1, None, 1, "a.json", 0, 0, 0), (0, 0, 1, None, 2, "b.json", 0, 0, 0)],
    )


def test_strict_load_writes_no_tables_if_a_file_is_malformed(spark, tmp_path):
    files_df = create_files_df(spark, {"a.json": document(), "bad.json": "{"})
    with pytest.raises(MalformedFilesError, match="bad.json"):
        load(spark, files_df, f"{tmp_path}/staging", f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_cli_writes_one_file_per_table(spark, landing, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    paths = [str(landing), f"{tmp_path}/staging", f"{tmp_path}/out"]
    assert cli.main(["load", *paths, "--single-file"]) == 0
    assert [len(list((tmp_path / "out" / t.name).glob("*.csv"))) for t in TABLES] == [
        1
    ] * 8
    assert "cut.json" in capsys.readouterr().out


def test_cli_repair_rules_extend_defaults(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    source = f"{tmp_path}/files.parquet"
    model = {"id": "33", "installationId": "7", "vers": "v1"}
    create_files_df(spark, {"a.json": model}).write.parquet(source)
    rule_args = ["--rename-key", "vers=version", "--unquote", "installationId=7"]
    assert (
        cli.main(
            ["resume", source, f"{tmp_path}/staging", f"{tmp_path}/out", *rule_args]
        )
        == 0
    )
    (roof,) = read_csv_records(tmp_path / "out" / "1_roof")
    assert (roof["roof_id"], roof["installationId"], roof["version"]) == (
        "33",
        "7",
        "v1",
    )


def test_failed_load_resumes_without_rereading_source(
    spark, landing, tmp_path, monkeypatch
):
    staging_dir = f"{tmp_path}/staging"
    output_dir = tmp_path / "out"
    failed_dir = output_dir / TABLES[4].name
    original_write_csv = resume.write_csv

    def fail_on_one_table(rows, folder, name, single_file):
        if name == failed_dir.name:
            failed_dir.mkdir(parents=True)
            (failed_dir / "part-half-written.csv").write_text("polygon_exterior\n1,2")
            raise OSError("made-up failure")
        original_write_csv(rows, folder, name, single_file)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(resume, "write_csv", fail_on_one_table)
        resume.ResumableLoad(spark, str(landing), staging_dir, str(output_dir)).run()
    completed_parts = {
        part for part in output_dir.glob("*/*.csv") if part.parent != failed_dir
    }

    resumed_load = resume.ResumableLoad(
        spark, f"{tmp_path}/gone", staging_dir, str(output_dir)
    )
    resumed_load.run()
    assert {
        part for part in output_dir.glob("*/*.csv") if part.parent != failed_dir
    } == completed_parts
    assert [resumed_load.progress()[table.name] for table in TABLES] == [
        1,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
    ]
    expected = plain.build_output_tables([document(1), document(2)])
    assert_same_rows(resumed_load.read(TABLES[4]), expected[failed_dir.name])


def test_validation_stages_valid_batches_and_reports_rejections(spark, tmp_path):
    files_df = create_files_df(
        spark, {"a.json": '{"id": "33"}', "a.txt": "{"}, sender="tidy"
    ).union(
        create_files_df(
            spark, {"b.json": "{}", "c.json": "{", "d.json": ""}, sender=None
        )
    )
    validate_and_stage_batches(files_df, f"{tmp_path}/staging", f"{tmp_path}/notices")
    staged_df = spark.read.parquet(f"{tmp_path}/staging/staged")
    assert_same_rows(
        staged_df.select("staged_name", "staged_text"), [("a_fixed.json", '{"id": 33}')]
    )
    (notice,) = collect_records(spark.read.json(f"{tmp_path}/notices/refusals"))
    assert [file["file_name"] for file in notice["files"]] == ["c.json", "d.json"]
    assert all(file["detail"] for file in notice["files"])


def test_paginated_rejection_notice_lists_every_file(spark):
    batch_exprs = ["'crew' AS sender", "date'2024-04-01' AS batch_date"]
    malformed_df = spark.range(100).selectExpr(
        *batch_exprs, "string(id) AS file_name", "'cut' AS detail"
    )
    rejected_df = spark.range(1).selectExpr(
        *batch_exprs, "120 AS file_count", "100 AS malformed_count"
    )
    pages = build_rejection_notices(
        malformed_df, rejected_df, files_per_page=25
    ).collect()
    assert sorted(page.page for page in pages) == [1, 2, 3, 4]
    assert sorted(int(file.file_name) for page in pages for file in page.files) == list(
        range(100)
    )


def test_coercion_stages_full_document_and_changes_only_numeric_fields(spark, tmp_path):
    site = {
        "units": {"area": "12"},
        "obstructions": [{"radius": "1e2", "id": "3.0", "x": "1"}],
    }
    files_df = create_files_df(
        spark, {"a.json": {"id": "7", "version": "8", "siteModel": site}}
    )
    (row,) = stage_coerced(files_df, str(tmp_path)).outcomes().collect()
    site["obstructions"][0]["radius"] = 100.0
    assert json.loads(row.staged_text) == {"id": 7, "version": "8", "siteModel": site}
    assert row.coerced_at == ["id", "siteModel.obstructions[0].radius"]


def test_quarantine_preserves_text_and_releases_only_fixed_or_deleted_files(
    spark, tmp_path
):
    quarantine = Quarantine(spark, str(tmp_path))
    names = ["fixed.json", "gone.json", "worse.json", "quiet.json"]
    quarantine.hold(
        create_files_df(spark, dict.fromkeys(names, " {\r\n") | {"fine.json": "{}"})
    )
    deliveries = [
        make_delivery_row(1, "fixed.json", document(7), hours=2),
        make_delivery_row(2, "fixed.json", "{", hours=1),
        make_delivery_row(3, "gone.json", None, hours=1),
        make_delivery_row(4, "worse.json", "{}", hours=1),
        make_delivery_row(5, "worse.json", "[]", hours=1),
    ]
    for _ in range(2):
        quarantine.retry(spark.createDataFrame(deliveries, DELIVERY_COLUMNS))
    quarantined_df = quarantine.held().select("file_name", "file_text")
    assert_same_rows(
        quarantined_df, [("worse.json", " {\r\n"), ("quiet.json", " {\r\n")]
    )
    recovered_df = quarantine.recovered().typed().select("source_file_name", "roof_id")
    assert_same_rows(recovered_df, [("fixed.json", 7)])


def test_salvage_recovers_exactly_the_complete_planes_in_truncated_files(spark):
    model = document(
        buildings=[
            make_gable_building(0, material="\"]} it's // odd"),
            make_gable_building(2, x=20),
        ]
    )
    text = json.dumps(model)

    def find_end_offset(element: dict) -> int:
        return text.index(json.dumps(element)) + len(json.dumps(element))

    building_ends = [
        find_end_offset(building) for building in model["siteModel"]["buildings"]
    ]
    plane_ends = [
        (b, find_end_offset(plane)) for b, _, plane in plain.get_mounting_planes(model)
    ]
    end_offsets = building_ends + [end for _, end in plane_ends]
    cutoffs = {
        *range(0, len(text), 37),
        *(end + delta for end in end_offsets for delta in range(-1, 5)),
    }
    files_df = create_files_df(
        spark, {f"{cutoff}.json": text[:cutoff] for cutoff in cutoffs}
    )

    salvaged_df = salvage_planes(find_malformed_files(files_df))
    expected = [
        (f"{cutoff}.json", "cut", cutoff >= building_ends[b], *row)
        for cutoff in cutoffs
        for (b, end), row in zip(plane_ends, plain.flat_rows(model)[TABLES[1].name])
        if cutoff >= end
    ]
    columns = ["file_name", "damage", "building_complete", *TABLES[1].columns]
    assert_same_rows(salvaged_df.select(columns), expected)


def test_salvage_recovers_all_planes_from_nonstandard_json(spark):
    text = json.dumps(document(5))
    malformed_texts = {
        "mark": "﻿" + text.replace("Planes", "Planess"),
        "quotes": text.replace('"', "'"),
        "commas": text.replace("}", ",}"),
        "comments": text.replace('"area"', '/* "} */ // {\n "area"'),
        "bare_keys": text.replace('"siteModel"', "siteModel").replace(
            '"id": 5', '"id": 005'
        ),
        "constants": text.replace('"radius": 0.5', '"radius": NaN, "note": "raw\ttab"'),
        "junk": text + "], it's done",
        "listed": f"[{text}]",
        "twice": f"{text}\n{text}",
        "hopeless": "no JSON at all",
    }
    files_df = create_files_df(
        spark, {f"{name}.json": content for name, content in malformed_texts.items()}
    )
    plane_counts_df = (
        salvage_planes(find_malformed_files(files_df))
        .filter("salvaged AND building_complete AND damage = 'sloppy' AND roof_id = 5")
        .groupBy(F.substring_index("file_name", ".", 1))
        .count()
    )
    expected = {name: 2 for name in malformed_texts if name != "hopeless"} | {
        "twice": 4
    }
    assert dict(plane_counts_df.collect()) == expected


def test_salvage_skips_wrong_type_elements_and_keeps_buildings_without_planes(spark):
    planes_json = '[{"id":1}, 7, {"id":2}, {"id":3,"ar'
    buildings_json = '[{"mountingPlanes": []}, {}, 5, {"mountingPlanes": ' + planes_json
    files_df = create_files_df(
        spark, {"cut.json": '{"siteModel": {"buildings": ' + buildings_json}
    )
    columns = [
        "building_index",
        "building_complete",
        "plane_index",
        "mounting_plane_id",
    ]
    assert_same_rows(
        salvage_planes(files_df).select(columns),
        [
            (0, True, None, None),
            (1, True, None, None),
            (3, False, 0, 1),
            (3, False, 2, 2),
        ],
    )
