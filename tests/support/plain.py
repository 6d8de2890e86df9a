"""Pure-Python validation, repair, casting and flattening, sharing no code with the library."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

import pyarrow.parquet as pq

TABLE_NAMES = (
    *("roof_files", "roof_deliveries", "site_models"),
    *("loaded_roofs", "loaded_planes", "loaded_edges"),
)
OUTPUT_TABLES = (
    "1_roof",
    "2_building_mounting_plane",
    "3_building_mounting_plane_penetration",
    "4_building_mounting_plane_penetration_ring_edge",
    "5_building_mounting_plane_polygon_exterior_ring",
    "6_building_mounting_plane_polygon_interior_ring_edge",
    "7_site_model_obstruction",
    "8_site_model_obstruction_ring_edge",
)
QUOTED_NUMBERS = {
    "pitchAngle": "18.39688505962881",
    "azimuthAngle": "357.0",
    "id": "33",
}

_VECTOR = dict.fromkeys("xyz", "double")
_ANGLES = (
    "angleBetweenBearingVectorAndRightVector",
    "angleBetweenBearingVectorAndUpVector",
)
_EDGE = {
    **dict(id="bigint", startPoint=_VECTOR, endPoint=_VECTOR),
    **dict.fromkeys(["bearingVector", "edgeCondition", "sidingMaterial"], "string"),
    **dict.fromkeys(_ANGLES, "double"),
}
_RING = {"windingDirection": "string", "edges": [_EDGE]}
_PLANE = {
    **dict(
        id="bigint", roofMaterialType="string", azimuthVector=_VECTOR, centroid=_VECTOR
    ),
    **dict.fromkeys(["area", "azimuthAngle", "pitchAngle"], "double"),
    "coordinateSystem": dict.fromkeys(["xAxis", "yAxis", "zAxis"], _VECTOR),
    "polygon": {"exteriorRing": _RING, "interiorRings": [_RING]},
    "penetrations": [{"id": "bigint", "obstructionId": "bigint", "ring": _RING}],
}
_OBSTRUCTION = {
    **dict(id="bigint", center=_VECTOR, radius="double", ring=_RING),
    **dict.fromkeys(["featureName", "shapeType"], "string"),
}
SCHEMA = {
    **dict.fromkeys(["id", "installationId", "externalSiteModelSourceId"], "bigint"),
    **dict.fromkeys(["version", "dateCreated"], "string"),
    "siteModel": {
        "buildings": [{"mountingPlanes": [_PLANE]}],
        "obstructions": [_OBSTRUCTION],
        **dict.fromkeys(["headingVector", "northVector"], _VECTOR),
        "units": dict.fromkeys(["angle", "area", "length"], "string"),
    },
}


class FloatLiteral(float):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __init__(self, literal: str):
        self.spelling = literal


def parse(text: str, hook=dict):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_float=FloatLiteral,
        parse_constant=reject_constant,
        object_pairs_hook=hook,
    )


def respell(pairs) -> dict:
    return {
        "mountingPlanes" if key == "mountingPlaness" else key: value
        for key, value in pairs
    }


def _repair(pairs) -> dict:
    return respell(
        (
            key,
            (
                parse(value)
                if type(value) is str and QUOTED_NUMBERS.get(key) == value
                else value
            ),
        )
        for key, value in pairs
    )


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
    }
    return "null" if value is None else type_names.get(type(value), "float")


def join_path(path: str | None, key: str) -> str:
    return key if path is None else f"{path}.{key}"


def walk(value, path=None, key=None):
    """Yield ``(path, key, value)`` for every nested value. The key is None for array elements."""
    if path is not None:
        yield path, key, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk(child, join_path(path, name), name)
    elif isinstance(value, list):
        for element in value:
            yield from walk(element, f"{path}[]")


def walk_declared(value, schema=SCHEMA, path=None):
    """Yield the path, declared type and value of every node covered by the schema."""
    yield path, schema, value
    if isinstance(value, dict) and isinstance(schema, dict):
        for key in value.keys() & schema.keys():
            yield from walk_declared(value[key], schema[key], join_path(path, key))
    elif isinstance(value, list) and isinstance(schema, list):
        for element in value:
            yield from walk_declared(element, schema[0], f"{path}[]")


def _to_json_text(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(k)}:{_to_json_text(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return getattr(value, "spelling", None) or json.dumps(value, ensure_ascii=False)


def typed(value, schema=SCHEMA, coerce=False):
    """Cast a value to the schema, replacing incompatible values with None."""
    if isinstance(schema, dict):
        if isinstance(value, dict):
            return {
                key: typed(value.get(key), field_type, coerce)
                for key, field_type in schema.items()
            }
        return None
    if isinstance(schema, list):
        return (
            [typed(v, schema[0], coerce) for v in value]
            if isinstance(value, list)
            else None
        )
    if schema == "string":
        return (
            value if value is None or isinstance(value, str) else _to_json_text(value)
        )
    if coerce and isinstance(value, str) and value == value.strip():
        try:
            value = parse(value)
        except ValueError:
            return None
    value_type = json_type(value)
    if schema == "double":
        return float(value) if value_type in ("integer", "float") else None
    if schema == "bigint":
        return value if value_type == "integer" and -(2**63) <= value < 2**63 else None
    return value if value_type == "boolean" else None


def at(value, path: str):
    for key in path.split("."):
        value = None if value is None else value[key]
    return value


def get_mounting_planes(model: dict) -> list[tuple[int, int, dict | None]]:
    return [
        (building_idx, plane_idx, plane)
        for building_idx, building in enumerate(at(model, "siteModel.buildings") or [])
        for plane_idx, plane in enumerate(at(building, "mountingPlanes") or [])
    ]


def plane_count(model: dict) -> int:
    return sum(plane is not None for _, _, plane in get_mounting_planes(model))


def parse_created_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z", text or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def flat_rows(model: dict) -> dict[str, list[tuple]]:
    """Flatten a typed document into the eight output tables, without cleaning or deduplication."""

    def get_fields(value, *paths):
        suffixes = {True: (".x", ".y", ".z"), False: ("",)}
        return [
            at(value, p.rstrip("*") + suffix)
            for p in paths
            for suffix in suffixes[p.endswith("*")]
        ]

    def flatten_edges(ring, parent, with_winding=False):
        fields = (
            "bearingVector",
            "edgeCondition",
            "endPoint*",
            "sidingMaterial",
            "startPoint*",
        )
        winding = get_fields(ring, "windingDirection") if with_winding else []
        return [
            (
                at(edge, "id"),
                at(parent, "id"),
                *get_fields(edge, *_ANGLES, *fields),
                *winding,
            )
            for edge in at(ring, "edges") or []
        ]

    site, roof_id = model["siteModel"], model["id"]
    root_fields = get_fields(
        model,
        "id",
        "externalSiteModelSourceId",
        "installationId",
        "version",
        "dateCreated",
    )
    units = ("units.angle", "units.area", "units.length")
    rows = [[] for _ in OUTPUT_TABLES]
    rows[0].append(
        (*root_fields, *get_fields(site, "headingVector*", "northVector*", *units))
    )
    axes = [f"coordinateSystem.{axis}Axis*" for axis in "xyz"]
    for _, _, plane in get_mounting_planes(model):
        geometry = get_fields(
            plane, "area", "azimuthAngle", "azimuthVector*", "centroid*", *axes
        )
        plane_id, pitch, material = get_fields(
            plane, "id", "pitchAngle", "roofMaterialType"
        )
        rows[1].append((plane_id, roof_id, *geometry, pitch, material))
        for penetration in at(plane, "penetrations") or []:
            penetration_fields = get_fields(
                penetration, "obstructionId", "ring.windingDirection"
            )
            rows[2].append((at(penetration, "id"), plane_id, *penetration_fields))
            rows[3] += flatten_edges(at(penetration, "ring"), penetration)
        rows[4] += flatten_edges(
            at(plane, "polygon.exteriorRing"), plane, with_winding=True
        )
        for ring in at(plane, "polygon.interiorRings") or []:
            rows[5] += flatten_edges(ring, plane)
    for obstruction in at(site, "obstructions") or []:
        obstruction_fields = get_fields(
            obstruction, "center*", "featureName", "radius", "shapeType"
        )
        rows[6].append((at(obstruction, "id"), roof_id, *obstruction_fields))
        rows[7] += flatten_edges(
            at(obstruction, "ring"), obstruction, with_winding=True
        )
    return dict(zip(OUTPUT_TABLES, rows))


def clean_rows(table: str, rows: list[tuple]) -> list[tuple]:
    if table[0] not in "456":
        return rows
    return [
        tuple(None if str(v).lower() in ("none", "null") else v for v in row)
        for row in rows
    ]


def identity(row: tuple) -> tuple:
    """Return a deduplication key that treats NaNs as equal. Python already equates -0.0 and 0.0."""
    return tuple(value if value == value else ("NaN",) for value in row)


def deduplicate_rows(table: str, rows: list[tuple]) -> list[tuple]:
    return (
        rows
        if table == "1_roof"
        else list({identity(row): row for row in rows}.values())
    )


def flatten_models(models) -> dict[str, list[tuple]]:
    flattened = [flat_rows(model) for model in models]
    return {
        table: [row for tables in flattened for row in tables[table]]
        for table in OUTPUT_TABLES
    }


def build_output_tables(models) -> dict[str, list[tuple]]:
    return {
        name: deduplicate_rows(name, clean_rows(name, rows))
        for name, rows in flatten_models(models).items()
    }


@dataclass
class File:
    """A file from the landing zone or the delivery feed."""

    file_name: str
    file_text: str | None
    sender: str | None = None
    modified_at: datetime | None = None
    delivery_id: int | None = None
    received_at: datetime | None = None

    @cached_property
    def reason(self) -> str | None:
        try:
            return None if isinstance(parse(self.file_text), dict) else "not_object"
        except ValueError:
            return "syntax" if self.file_text.strip(" \t\r\n") else "empty"

    @cached_property
    def raw(self) -> dict:
        return parse(self.file_text)

    @cached_property
    def repaired(self) -> dict:
        return parse(self.file_text, _repair)

    @cached_property
    def model(self) -> dict:
        return typed(self.repaired)

    @cached_property
    def faults(self) -> list[str]:
        rules = {
            "pitchAngle": "quoted_pitch",
            "azimuthAngle": "quoted_azimuth",
            "id": "quoted_id",
        }
        return [
            rules.get(key, "misspelled_planes")
            for _, key, value in walk(self.raw)
            if key == "mountingPlaness"
            or (key in rules and value == QUOTED_NUMBERS[key])
        ]

    @cached_property
    def status(self) -> str:
        if not self.file_name.endswith(".json"):
            return "ignored"
        if self.file_text is None:
            return "removed"
        return "skipped" if self.reason else "fixed" if self.faults else "staged"

    @property
    def staged_name(self) -> str | None:
        fixed_name = self.file_name.split(".")[0] + "_fixed.json"
        return {"staged": self.file_name, "fixed": fixed_name}.get(self.status)

    @property
    def byte_count(self) -> int:
        return len(self.file_text.encode())


def filter_staged_files(files) -> list[File]:
    return [file for file in files if file.staged_name]


class Data:
    """The source tables that contain full documents, loaded from a data directory."""

    def __init__(self, data_dir: str):
        def read_records(name: str) -> list[dict]:
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.files = [File(**row) for row in read_records("roof_files")]
        self.documents = filter_staged_files(self.files)
        deliveries_by_id = {
            row["delivery_id"]: File(**row) for row in read_records("roof_deliveries")
        }
        self.deliveries = sorted(
            deliveries_by_id.values(), key=lambda d: (d.modified_at, d.delivery_id)
        )
        self.current = filter_staged_files(
            {f.file_name: f for f in self.files + self.deliveries}.values()
        )
        keys = (
            "id",
            "externalSiteModelSourceId",
            "installationId",
            "version",
            "dateCreated",
        )
        self.archive = {
            name: dict(zip((*keys, "siteModel"), values))
            for name, *values in (row.values() for row in read_records("site_models"))
        }
