"""Pure-Python reference implementations that compute expected rows, each named after its job."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from tests.support import plain
from tests.support.plain import (
    OUTPUT_TABLES,
    Data,
    at,
    build_output_tables,
    filter_staged_files,
)


def _group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _make_table_reference(table_number: int):
    return lambda data: build_output_tables(f.model for f in data.documents)[
        OUTPUT_TABLES[table_number - 1]
    ]


roof_table = _make_table_reference(1)
mounting_plane_table = _make_table_reference(2)
penetration_table = _make_table_reference(3)
penetration_edge_table = _make_table_reference(4)
exterior_edge_table = _make_table_reference(5)
interior_edge_table = _make_table_reference(6)
obstruction_table = _make_table_reference(7)
obstruction_edge_table = _make_table_reference(8)


def load_site_folder(data: Data):
    tables = build_output_tables(file.model for file in data.documents)
    return zip(tables, (14, 21, 4, 13, 14, 13, 8, 14), map(len, tables.values()))


def load_with_lineage(data: Data):
    tables = plain.flatten_models(file.model for file in data.documents)
    return zip(tables, (15, 24, 9, 19, 19, 20, 10, 18), map(len, tables.values()))


def preview_deliveries(data: Data):
    snapshots = [
        build_output_tables(f.model for f in files)
        for files in (data.documents, data.current)
    ]
    for name in OUTPUT_TABLES:
        old, new = (Counter(map(plain.identity, tables[name])) for tables in snapshots)
        yield name, old.total(), (new - old).total(), (old - new).total(), new.total()


def resume_stopped_load(data: Data):
    return [
        (name, 1 if name < "4" else 2, row_count)
        for name, _, row_count in load_site_folder(data)
    ]


def write_monthly_parquet(data: Data):
    counts = Counter()
    for model in data.archive.values():
        created = plain.parse_created_time(model["dateCreated"])
        for name, rows in build_output_tables([model]).items():
            counts[name, f"{created:%Y-%m}" if created else "unknown"] += len(rows)
    return [(*key, count) for key, count in counts.items() if count]


def restage_folder(data: Data):
    return [
        (f.file_name, f.staged_name, f.model["id"], f.delivery_id) for f in data.current
    ]


def incremental_load(data: Data):
    return build_output_tables(file.model for file in data.current)[OUTPUT_TABLES[1]]


def strict_batch_gate(data: Data):
    files = (file for file in data.files if file.status != "ignored")
    for batch_key, batch_files in _group_by_key(
        ((f.sender, f.modified_at.date()), f) for f in files
    ).items():
        malformed = [file.file_name for file in batch_files if file.status == "skipped"]
        staged_count = 0 if malformed else len(batch_files)
        yield *batch_key, len(batch_files), len(malformed), min(
            malformed, default=None
        ), not malformed, staged_count


def repair_log(data: Data):
    for file in data.documents:
        for rule, match_count in Counter(file.faults).items():
            yield file.file_name, rule, match_count, file.staged_name


def coerce_quoted_numbers(data: Data):
    schema = plain.SCHEMA["siteModel"]["buildings"][0]["mountingPlanes"][0]
    fields = (
        "id",
        "area",
        "azimuthAngle",
        "pitchAngle",
        "centroid.x",
        "centroid.y",
        "centroid.z",
    )
    for file in data.documents:
        raw = plain.parse(file.file_text, plain.respell)
        model = plain.typed(raw, coerce=True)
        for building_idx, plane_idx, plane in plain.get_mounting_planes(model):
            if plane is not None:
                raw_plane = raw["siteModel"]["buildings"][building_idx][
                    "mountingPlanes"
                ][plane_idx]
                coerced_count = sum(
                    isinstance(value, str)
                    and plain.typed(value, data_type, coerce=True) is not None
                    for _, data_type, value in plain.walk_declared(raw_plane, schema)
                    if data_type in ("bigint", "double")
                )
                values = (at(plane, field) for field in fields)
                yield file.file_name, building_idx, plane_idx, model["id"], model[
                    "installationId"
                ], *values, coerced_count


def retry_quarantined(data: Data):
    for file in data.files:
        if file.status == "skipped":
            attempts = [d for d in data.deliveries if d.file_name == file.file_name]
            if not attempts:
                yield file.file_name, "waiting", 0, None, None, None
                continue
            latest = attempts[-1]
            outcome = {"removed": "removed", "skipped": "still_malformed"}.get(
                latest.status
            )
            roof_fields = (
                (None, None)
                if outcome
                else (latest.model["id"], plain.plane_count(latest.model))
            )
            yield file.file_name, outcome or "recovered", len(
                attempts
            ), latest.delivery_id, *roof_fields


def append_document_sources(data: Data):
    landed = [("landing", file.staged_name, file.model) for file in data.documents]
    for source, name, model in landed + [
        ("archive", *pair) for pair in data.archive.items()
    ]:
        root_fields = (
            model[key] for key in ("id", "installationId", "version", "dateCreated")
        )
        obstruction_count = sum(
            o is not None for o in at(model, "siteModel.obstructions") or []
        )
        yield source, name, *root_fields, plain.plane_count(model), obstruction_count


def _infer_schema(values: list):
    values = [value for value in values if value is not None]
    json_types = {plain.json_type(value) for value in values}
    if json_types == {"object"}:
        values_by_field = _group_by_key(
            pair for value in values for pair in value.items()
        )
        return {
            key: _infer_schema(field_values)
            for key, field_values in values_by_field.items()
        }
    if json_types == {"array"}:
        return [_infer_schema(sum(values, []))]
    if json_types == {"integer"} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    if json_types and json_types <= {"integer", "float"}:
        return "double"
    return "boolean" if json_types == {"boolean"} else "string"


def _infer_exemplar_schema(data: Data) -> dict:
    exemplars = [
        file.repaired for file in data.documents if file.file_name == "roof_8.json"
    ]
    return _infer_schema(exemplars) if exemplars else {}


def exemplar_schema(data: Data):
    for path, _, data_type in plain.walk(_infer_exemplar_schema(data)):
        if any(isinstance(leaf, str) for _, _, leaf in plain.walk(data_type, path)):
            yield path, {dict: "struct", list: "array"}.get(type(data_type), data_type)


def _count_non_null_leaves(model: dict) -> Counter:
    return Counter(
        path
        for path, _, value in plain.walk(model)
        if value is not None and not isinstance(value, dict | list)
    )


def scan_with_exemplar_schema(data: Data):
    schema = _infer_exemplar_schema(data)
    counts = [
        _count_non_null_leaves(plain.typed(file.repaired, schema))
        for file in data.documents
    ]
    for path, data_type in exemplar_schema(data):
        if data_type not in ("struct", "array"):
            yield path, data_type, sum(c[path] for c in counts), sum(
                path in c for c in counts
            )


def choose_exemplar(data: Data):
    ranked = sorted(
        (-len(_count_non_null_leaves(f.model)), f.byte_count, f.file_name)
        for f in data.documents
    )
    return [
        (rank, name, -neg_path_count, size)
        for rank, (neg_path_count, size, name) in enumerate(ranked[:10], 1)
    ]


def schema_census(data: Data):
    occurrences = _group_by_key(
        ((path, plain.json_type(value)), file.file_name)
        for file in data.documents
        for path, _, value in plain.walk(file.raw)
    )
    return [
        (*key, len(file_names), len(set(file_names)))
        for key, file_names in occurrences.items()
    ]


def sampled_schema_census(data: Data):
    sample_size = len(data.documents)
    file_counts = Counter()
    for file in data.documents:
        file_counts.update(
            {path for path, _, value in plain.walk(file.raw) if value is not None}
        )
    return [
        (path, count / sample_size, sample_size) for path, count in file_counts.items()
    ]


def _iter_declared_objects(document: dict):
    for path, schema, value in plain.walk_declared(document):
        if isinstance(schema, dict) and isinstance(value, dict):
            yield path, schema, value


def _find_schema_drift(document: dict) -> set[tuple[str, str]]:
    return {
        (plain.join_path(path, key), "absent" if key in schema else "undeclared")
        for path, schema, value in _iter_declared_objects(document)
        for key in schema.keys() ^ value.keys()
    }


def schema_drift(data: Data):
    drift_times = _group_by_key(
        ((file.sender, *drift), file.modified_at)
        for file in data.documents
        for drift in _find_schema_drift(file.repaired)
    )
    return [
        (*key, len(times), min(times), max(times)) for key, times in drift_times.items()
    ]


def _edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def suggest_key_repairs(data: Data):
    files_by_key = _group_by_key(
        ((path, key, tuple(schema)), file.file_name)
        for file in data.documents
        for path, schema, value in _iter_declared_objects(file.raw)
        for key in value.keys() - schema.keys()
    )
    for (path, key, declared_keys), file_names in files_by_key.items():
        distance, closest_key = min(
            (_edit_distance(key.lower(), name.lower()), name) for name in declared_keys
        )
        if distance <= 2:
            yield plain.join_path(path, key), closest_key, distance, len(
                set(file_names)
            )


def type_fault_audit(data: Data):
    counts = Counter(
        (file.file_name, path, plain.json_type(value))
        for file in data.documents
        for path, declared_type, value in plain.walk_declared(file.repaired)
        if value is not None
        and (
            plain.typed(value, declared_type) is None
            if isinstance(declared_type, str)
            else type(value) is not type(declared_type)
        )
    )
    return [(*key, count) for key, count in counts.items()]


def flatten_any_schema(data: Data):
    row_counts, columns = Counter(), defaultdict(set)

    def visit(value, path, table, column):
        if isinstance(value, dict):
            for key, child in value.items():
                visit(
                    child,
                    plain.join_path(path, key),
                    table,
                    plain.join_path(column, key),
                )
        elif isinstance(value, list):
            for element in value:
                row_counts[f"{path}[]", table] += 1
                visit(element, f"{path}[]", f"{path}[]", None)
        elif value is not None:
            columns[table].add("value" if column is None else column)

    for file in data.documents:
        row_counts["$", None] += 1
        visit(file.repaired, None, "$", None)
    return [
        (table, parent, n, sorted(columns[table]))
        for (table, parent), n in row_counts.items()
    ]


def load_audit(data: Data):
    for key, files in _group_by_key(
        ((f.sender, f.status), f) for f in data.files
    ).items():
        yield *key, len(files), sum(f.byte_count for f in files), max(
            f.modified_at for f in files
        )


def staged_name_collisions(data: Data):
    name_counts = Counter(file.staged_name for file in data.documents)
    for file in data.documents:
        if name_counts[file.staged_name] > 1:
            yield file.file_name, file.staged_name, file.status == "fixed", name_counts[
                file.staged_name
            ]


def duplicate_documents(data: Data):
    for file in data.documents:
        copies = [
            (f.modified_at, f.file_name)
            for f in data.documents
            if f.model == file.model
        ]
        if len(copies) > 1:
            yield file.file_name, file.model["id"], len(copies), min(copies)[1]


def table_row_audit(data: Data):
    for name, raw_rows in plain.flatten_models(data.archive.values()).items():
        distinct = plain.deduplicate_rows(name, raw_rows)
        final = plain.deduplicate_rows(name, plain.clean_rows(name, raw_rows))
        yield name, len(raw_rows), len(raw_rows) - len(distinct), len(distinct) - len(
            final
        ), len(final)


def duplicate_key_audit(data: Data):
    key_lengths = {"1": 1, "2": 2, "3": 2, "6": 1, "7": 2}
    for name, rows in build_output_tables(data.archive.values()).items():
        if key_length := key_lengths.get(name[0]):
            for key, count in Counter(row[:key_length] for row in rows).items():
                if count > 1 or None in key:
                    yield name, *(*key, None)[:2], count, None in key


def foreign_key_audit(data: Data):
    tables = build_output_tables(data.archive.values())
    key_prefixes = {
        1: "roof",
        2: "mounting_plane",
        3: "penetration",
        7: "site_model_obstruction",
    }
    for child, parent_number in zip(OUTPUT_TABLES[1:], (1, 2, 3, 2, 2, 1, 7)):
        parent = OUTPUT_TABLES[parent_number - 1]
        parent_counts, foreign_keys = Counter(row[0] for row in tables[parent]), [
            row[1] for row in tables[child]
        ]
        matches = [parent_counts[value] for value in foreign_keys if value is not None]
        counts = (
            foreign_keys.count(None),
            matches.count(0),
            matches.count(1),
            sum(n > 1 for n in matches),
        )
        fanout = sum(matches) / len(foreign_keys) if foreign_keys else None
        yield child, f"{key_prefixes[parent_number]}_id", parent, len(
            foreign_keys
        ), *counts, fanout


def cross_roof_merges(data: Data):
    model_tables = [
        (model["id"], build_output_tables([model])) for model in data.archive.values()
    ]
    for name in OUTPUT_TABLES:
        if name[0] in "34568":
            roof_ids_by_row = _group_by_key(
                (plain.identity(row), roof_id)
                for roof_id, tables in model_tables
                for row in tables[name]
            )
            counts = [len(set(ids)) for ids in roof_ids_by_row.values()]
            yield name, len(counts), sum(n > 1 for n in counts), max(
                counts, default=0
            ), sum(counts)


def stream_stage_files(data: Data):
    for d in data.deliveries:
        roof_id = d.model["id"] if d.staged_name else None
        yield d.delivery_id, d.file_name, d.status, d.staged_name, roof_id


def stream_load_tables(data: Data):
    tables = build_output_tables(
        delivery.model for delivery in filter_staged_files(data.deliveries)
    )
    return [(name, len(rows)) for name, rows in tables.items()]


def stream_status_by_hour(data: Data):
    deliveries_by_hour = _group_by_key(
        (d.modified_at.replace(minute=0, second=0, microsecond=0), d)
        for d in data.deliveries
        if d.status != "ignored"
    )
    for hour, deliveries in deliveries_by_hour.items():
        status_counts = Counter(d.status for d in deliveries)
        late_count = sum(
            d.received_at - d.modified_at > timedelta(hours=1) for d in deliveries
        )
        yield hour, len(deliveries), *(
            status_counts[s] for s in ("removed", "skipped", "fixed")
        ), late_count


def stream_current_roofs(data: Data):
    def recency_key(delivery):
        created = plain.parse_created_time(delivery.model["dateCreated"])
        return created.timestamp() if created else -math.inf, delivery.delivery_id

    for roof_id, deliveries in _group_by_key(
        (d.model["id"], d) for d in filter_staged_files(data.deliveries)
    ).items():
        if roof_id is not None:
            latest = max(deliveries, key=recency_key)
            created = plain.parse_created_time(latest.model["dateCreated"])
            roof_fields = (
                latest.model["installationId"],
                created,
                plain.plane_count(latest.model),
            )
            yield roof_id, latest.delivery_id, *roof_fields, len(deliveries)


def stream_fix_turnaround(data: Data):
    for delivery in data.deliveries:
        if delivery.status == "skipped":
            fixes = [
                (
                    fix.delivery_id,
                    (fix.modified_at - delivery.modified_at) // timedelta(seconds=1),
                )
                for fix in filter_staged_files(data.deliveries)
                if fix.file_name == delivery.file_name
                and timedelta(0)
                < fix.modified_at - delivery.modified_at
                <= timedelta(hours=24)
            ]
            yield delivery.delivery_id, delivery.file_name, delivery.sender, *(
                fixes[0] if fixes else (None, None)
            )


def stream_schema_drift(data: Data):
    occurrences_by_path = _group_by_key(
        (path, (d.received_at, d.delivery_id))
        for d in filter_staged_files(data.deliveries)
        for path, drift in _find_schema_drift(d.repaired)
        if drift == "undeclared"
    )
    return [
        (path, len(occurrences), *min(occurrences))
        for path, occurrences in occurrences_by_path.items()
    ]
