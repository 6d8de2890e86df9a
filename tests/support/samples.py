"""Synthetic site models and tables for tests, including intentionally invalid data."""

import copy
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain

APRIL = datetime(2024, 4, 1, tzinfo=timezone.utc)
JULY = datetime(2024, 7, 1, tzinfo=timezone.utc)

FILE_COLUMNS = (
    "file_name string, sender string, modified_at timestamp, file_text string"
)
DELIVERY_COLUMNS = (
    "delivery_id long, file_name string, sender string, modified_at timestamp, "
    "received_at timestamp, file_text string"
)

# Intentionally malformed inputs (not exactly one JSON object), keyed by expected rejection reason.
MALFORMED = {
    "empty": ["", " \t\r\n"],
    "not_object": ["[]", '[{"id": 1}]', "null", "3", '"{}"', "true"],
    "syntax": [
        '{"id": 1',
        '{"id": "33"',
        '{"id": "33"4}',
        '\ufeff{"id": 1}',
        "{'id': 1}",
        "{id: 1}",
        '{"id": 01}',
        '{"id": +1}',
        '{"id": 1.}',
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": tru}',
        '{"a": "raw\ttab"}',
        '{"a": "\\x"}',
        '{"a": "\\u00\u0131\u0131"}',
        '{"id": 1,}',
        '{"id": 1 /* note */}',
        '{"id": 1} // note',
        '{"id": 1} junk',
        '{"id": 1}\n{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1},7',
        '{"id": 1}]',
        '{"id": 1}}',
        '{"id": 1}],{}',
        '{"id": 1},"more":{}',
        '{"id": 1},"text":null',
        '{"id": 1}},"more":{"a":{}',
        '{"id": 1}}}',
        '{"id": 1}\x00',
        '\x0c{"id": 1}',
        '{"id": 1}\u00a0',
        "\u00a0",
    ],
}

# Valid JSON that exercises edge cases in repair and schema-based parsing.
EDGE_CASE_JSON = [
    "{}",
    ' \r\n{\r\n  "id"\t:\n"33"\n}\n',
    '{"\\u0069d": "3\\u0033", "installationId": "\\u0037"}',
    '{"version": "says \\"id\\": \\"33\\", \\"mountingPlaness\\": []", "id": 2}',
    '{"a\\"id": "33", "list": ["id", "33", "mountingPlaness"], "b": "mountingPlaness"}',
    '{"a": "\\\\", "id": "33"}',
    '{"id": "33", "id": 4}',
    '{"id": 4, "id": "33"}',
    '{"id": 4, "id": "four"}',
    '{"hidden": {"id": "33"}, "hidden": 1}',
    '{"siteModel": {"units": {"angle": "degree"}}, "siteModel": {"units": {"area": "foot"}}}',
    '{"deep": [[{"azimuthAngle": "357.0"}, {"azimuthAngle": "357.00"}]], "Id": "33"}',
    '{"siteModel": {"buildings": [{"mountingPlanes": [{"id": 1}], "mountingPlaness": [{}]}]}}',
    '{"siteModel": {"buildings": [{"mountingPlaness": [{"id": "33"}], "mountingPlanes": []}]}}',
    '{"siteModel": {"buildings": [7, "", [{"mountingPlanes": [{}]}], {"mountingPlanes": [1]}]}}',
    '{"id": 3.0, "installationId": 9223372036854775808, "externalSiteModelSourceId": 1e2}',
    '{"id": -9223372036854775808, "installationId": "9223372036854775807"}',
    '{"id": -0, "version": 1.50, "dateCreated": {"z": 1e-05, "a": [true, null, "é"]}}',
    '{"version": [1, 2.0], "dateCreated": false, "siteModel": []}',
    '{"siteModel": {"northVector": {"x": "NaN", "y": 1e999, "z": 100000000000000000000}}}',
    '{"siteModel.units": {"angle": 1}, "": {"": [[], [null, 1]]}, "a[]": 1, "a": [2]}',
    '{"siteModel": {"northVector": {"x": 0.0, "y": 1}}, "version": ":-0.0,"}',
    '{"version": ":-0.0,", "siteModel": {"northVector": {"y": 1.0, "x": -0.0}}, "extra": 1}',
    '{"siteModel": {"northVector": {"x": 0.0, "y": 1}}, "version": ":0.0,"}',
    '{"_corrupt_record": "x", "fault": "y", "id": 6}',
    '{"id": {"id": 5}, "installationId": [7], "siteModel": {"northVector": [{}], "units": ""}}',
    '{"siteModel": {"obstructions": [{"id": "a", "center": 4, "radius": 2}, {}]}, "id": ""}',
]

EDGE_CASE_STRINGS = [
    *("None", "NULL", "null", " none ", "null ", "", " ", "N/A", "nonesuch"),
    *(
        'a,"b"',
        "line\nbreak",
        "old\r\nline",
        "\r",
        "back\\",
        '\\"',
        "#hash",
        "屋根 🏠",
        '"\x00"',
    ),
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 22.5, 337.5, 370.0]
EDGE_CASE_DATES = [
    *(None, "", "None", "2023-02-30T10:00:00Z", "2023-03-01", "2023-03-01 10:00:00"),
    *("2023-03-01T10:00:00+01:00", "2023-03-01T24:00:00Z", "2023-03-01T23:59:60Z"),
    *("2023-03-01T10:00:00Z\n", " 2023-03-01T10:00:00Z", "2023-3-1T10:00:00Z"),
]
_MIXED_TYPE_VALUES = [
    True,
    3,
    2.5,
    "3",
    "2.5",
    "1e3",
    "12,5",
    "",
    " 4",
    "NaN",
    [],
    [1],
    {},
    {"x": 1.0},
    2**70,
]


def point(x, y, z=0.0) -> dict:
    return {"x": float(x), "y": float(y), "z": float(z)}


def ring(vertices, conditions=None, winding=None) -> dict:
    edges = [
        {
            "id": edge_id,
            "startPoint": point(*start),
            "endPoint": point(*end),
            "bearingVector": None,
            "angleBetweenBearingVectorAndRightVector": 10.0 + edge_id,
            "angleBetweenBearingVectorAndUpVector": 20.0 + edge_id,
            "edgeCondition": conditions[edge_id] if conditions else "none",
            "sidingMaterial": "None",
        }
        for edge_id, (start, end) in enumerate(
            zip(vertices, [*vertices[1:], vertices[0]])
        )
    ]
    return {"windingDirection": winding, "edges": edges}


def make_square_ring(x, y, side=1.0, winding=None) -> dict:
    return ring(
        [(x, y), (x + side, y), (x + side, y + side), (x, y + side)], winding=winding
    )


def make_gable_building(
    first_id=0, x=0.0, run=4.0, rise=3.0, depth=10.0, material="Slate"
) -> dict:
    """Create a gabled building. The first of its two planes has an interior ring and a penetration."""
    slope_length = math.hypot(run, rise)

    def make_plane(index: int, side: int) -> dict:
        eave_x, start_y, end_y = x + side * run, *(
            (0, depth) if side > 0 else (depth, 0)
        )
        vertices = [
            (eave_x, start_y, 0),
            (eave_x, end_y, 0),
            (x, end_y, rise),
            (x, start_y, rise),
        ]
        conditions = ["none", "none", "ridge", "none"]
        return {
            "id": first_id + index,
            "area": slope_length * depth - (side > 0),
            "azimuthAngle": 180.0 - 90 * side,
            "pitchAngle": math.degrees(math.atan2(rise, run)),
            "roofMaterialType": material,
            "azimuthVector": point(side, 0),
            "centroid": point(x + side * run / 2, depth / 2, rise / 2),
            "coordinateSystem": {
                "xAxis": point(0, side),
                "yAxis": point(-side * run / slope_length, 0, rise / slope_length),
                "zAxis": point(side * rise / slope_length, 0, run / slope_length),
            },
            "polygon": {
                "exteriorRing": ring(vertices, conditions, "CounterClockwise"),
                "interiorRings": (
                    [make_square_ring(x + 1, 5, winding="clockwise")]
                    if side > 0
                    else []
                ),
            },
            "penetrations": (
                [{"id": 0, "obstructionId": 1, "ring": make_square_ring(x + 1, 1)}]
                if side > 0
                else None
            ),
        }

    planes = [make_plane(0, 1), make_plane(1, -1)]
    area = sum(plane["area"] for plane in planes)
    return {
        "isPrimaryBuilding": first_id == 0,
        "totalRoofArea": area,
        "mountingPlanes": planes,
    }


def obstruction(obstruction_id: int, x: float, y: float) -> dict:
    return {
        "id": obstruction_id,
        "featureName": f"Vent {obstruction_id}",
        "shapeType": "Rectangle",
        "center": point(x, y, 1),
        "radius": 0.5,
        "ring": make_square_ring(x - 0.5, y - 0.5, winding="None"),
    }


def document(
    roof_id=1, created="2023-03-01T10:00:00Z", buildings=None, **overrides
) -> dict:
    """Create a valid site model with every nesting level populated."""
    return {
        "id": roof_id,
        "installationId": 100,
        "externalSiteModelSourceId": 0,
        "version": "v3",
        "dateCreated": created,
        "siteModel": {
            "buildings": [make_gable_building()] if buildings is None else buildings,
            "obstructions": [obstruction(1, 1.5, 1.5), obstruction(2, -0.25, 7.25)],
            "headingVector": point(1, 0),
            "northVector": point(0, 1),
            "units": {"angle": "degree", "area": "meter", "length": "meter"},
        },
        **overrides,
    }


def create_files_df(spark, contents_by_name: dict, sender="crew"):
    """Create a DataFrame of landed files from a mapping of file name to text or document."""
    rows = [
        (name, sender, APRIL, _as_text(content))
        for name, content in contents_by_name.items()
    ]
    return spark.createDataFrame(rows, FILE_COLUMNS)


def make_delivery_row(
    delivery_id: int, file_name: str, content, hours: float, late_hours: float = 0
) -> tuple:
    modified_at = JULY + timedelta(hours=hours)
    return (
        delivery_id,
        file_name,
        "crew",
        modified_at,
        modified_at + timedelta(hours=late_hours),
        _as_text(content),
    )


def _as_text(content) -> str | None:
    return json.dumps(content) if isinstance(content, dict) else content


def make_archive_row(file_name: str, model: dict) -> tuple:
    keys = (
        "id",
        "externalSiteModelSourceId",
        "installationId",
        "version",
        "dateCreated",
    )
    return file_name, *(model[key] for key in keys), model["siteModel"]


def _random_document(rng: random.Random) -> dict:
    buildings = [
        make_gable_building(
            first_id=rng.choice([0, 2 * i]),
            x=rng.choice([0.0, 8.0 * i]),
            rise=rng.choice([0.0, 1.0, 3.0, 6.0]),
            material=rng.choice(["Slate", "Thatch", " SLATE", "None"]),
        )
        for i in range(rng.randrange(4))
    ]
    created = (
        f"2023-0{rng.randint(1, 2)}-0{rng.randint(1, 3)}T{rng.randrange(24):02}:00:00Z"
    )
    model = document(
        rng.choice([5, 5, rng.randrange(25), rng.randrange(25)]),
        rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else created,
        buildings,
        installationId=rng.choice([5, rng.randrange(200)]),
        version=rng.choice(["v2", "v3", "v3"]),
    )
    if rng.random() < 0.4:
        length_units = ["inch", "Foot", "METER", "px", " foot", None]
        angle_units = ["radian", "Degree", "grad", None]
        model["siteModel"]["units"] = dict(
            angle=rng.choice(angle_units),
            area=rng.choice(length_units),
            length=rng.choice(length_units),
        )
    return model


def _inject_edge_cases(value, rng: random.Random, rate: float):
    """Randomly inject nulls, duplicates and edge-case numbers and strings, preserving types."""
    draw = rng.random()
    if draw < rate:
        return None
    if isinstance(value, dict):
        return {
            key: _inject_edge_cases(child, rng, rate) for key, child in value.items()
        }
    if isinstance(value, list):
        items = [_inject_edge_cases(item, rng, rate) for item in value]
        list_variants = [[], items * 2, items[::-1], items[1:], [None, *items]]
        return copy.deepcopy(rng.choice(list_variants)) if draw < 6 * rate else items
    if isinstance(value, float) and draw < 2 * rate:
        return rng.choice(EDGE_CASE_NUMBERS)
    if isinstance(value, str) and draw < 6 * rate:
        return rng.choice(EDGE_CASE_STRINGS)
    return -value if isinstance(value, float) and value == 0 and draw > 0.7 else value


def _inject_schema_errors(value, rng: random.Random, rate: float):
    """Randomly inject type mismatches, known repairable errors and misspelled or missing keys."""
    if isinstance(value, list):
        return [
            (
                rng.choice(_MIXED_TYPE_VALUES)
                if rng.random() < rate
                else _inject_schema_errors(item, rng, rate)
            )
            for item in value
        ]
    if not isinstance(value, dict):
        return None if isinstance(value, float) and not math.isfinite(value) else value
    mutated = {}
    for key, child in value.items():
        draw = rng.random()
        child = _inject_schema_errors(child, rng, rate)
        if draw < rate:
            mutated[key] = rng.choice(_MIXED_TYPE_VALUES)
        elif draw < 1.5 * rate:
            mutated[rng.choice([key.upper(), key[:-1], f"{key}_2", "remark"])] = child
        elif draw < 8 * rate and key in plain.QUOTED_NUMBERS:
            mutated[key] = plain.QUOTED_NUMBERS[key]
        elif draw < 20 * rate and key == "mountingPlanes":
            mutated["mountingPlaness"] = child
        elif draw > 1.8 * rate:
            mutated[key] = child
    return mutated


def _random_text(rng: random.Random) -> str:
    rate = rng.choice([0, 0.005, 0.02])
    model = _inject_schema_errors(
        _inject_edge_cases(_random_document(rng), rng, rate) or {}, rng, rate
    )
    text = json.dumps(
        model, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return text[: rng.randrange(len(text))] if rng.random() < 0.2 else text


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small versions of all six input tables with many edge cases and invalid records."""
    rng = random.Random(seed)
    texts = [
        *sum(MALFORMED.values(), []),
        *EDGE_CASE_JSON,
        *(_random_text(rng) for _ in range(70)),
    ]
    texts_by_name = {f"f{i}.json": text for i, text in enumerate(texts + texts[-12:])}
    edge_case_names = (
        "a.json",
        "a.v2.json",
        "a_fixed.json",
        "A.json",
        ".json",
        "b.JSON",
        "b.json.tmp",
    )
    texts_by_name |= {name: '{"id": "33"}' for name in edge_case_names}
    texts_by_name |= {"a_fixed.json": "{}", "é 屋.json": "{}"}
    texts_by_name["roof_8.json"] = json.dumps(
        document(
            8,
            Version=True,
            mixed=[1, 2.5],
            any=[1, "a"],
            big=2**70,
            none=[],
            grid=[[1]],
        )
        | {"odd.key`": 1, "hollow": {}, "nested": {"hollow": {}, "n": None}}
    )
    files = [
        (
            name,
            rng.choice(["a", "b", None]),
            APRIL + timedelta(hours=8 * rng.randrange(60)),
            text,
        )
        for name, text in texts_by_name.items()
    ]

    deliveries = []
    for delivery_id in range(120):
        name = rng.choice(
            ["busy.json", rng.choice(list(texts_by_name)), f"f{rng.randrange(20)}.json"]
        )
        text = rng.choice(
            [None, rng.choice(texts), _random_text(rng), _random_text(rng)]
        )
        hours = 140 + rng.randrange(12) * 6 + rng.choice([0, 0, 0.0001])
        deliveries.append(
            make_delivery_row(
                delivery_id, name, text, hours, rng.choice([0, 1, 1.0001, 90])
            )
        )
    deliveries += rng.choices(deliveries, k=25)
    rng.shuffle(deliveries)

    def generate_models(prefix: str) -> dict[str, dict]:
        rates = rng.choices([0, 0.005, 0.03], k=120)
        mutated = [
            _inject_edge_cases(_random_document(rng), rng, rate) or document()
            for rate in rates
        ]
        return {
            f"{prefix}{i}.json": model for i, model in enumerate(mutated + mutated[:8])
        }

    loaded = {"loaded_roofs": [], "loaded_planes": [], "loaded_edges": []}
    for name, model in (generate_models("old") | {"None": document()}).items():
        flattened = list(plain.flat_rows(model).values())
        batches = [
            [(name, *row) for row in flattened[0]],
            [(name, row[1], row[0], *row[2:]) for row in flattened[1]],
            [(name, model["id"], row[1], row[0], *row[2:]) for row in flattened[4]],
        ]
        for rows, batch in zip(loaded.values(), batches):
            rows += rng.choices([batch, batch * 2, batch[::2], []], [12, 2, 1, 1])[0]
    rng.shuffle(loaded["loaded_edges"])

    archive = [
        make_archive_row(name, model) for name, model in generate_models("m").items()
    ]
    return {
        "roof_files": files,
        "roof_deliveries": deliveries,
        "site_models": archive,
        **loaded,
    }


def write_tables(
    tables: dict[str, list[tuple]], reference_dir: Path, output_dir: Path
) -> str:
    """Write tables as Parquet using the schemas in ``reference_dir``. Missing tables are written empty."""
    for name in plain.TABLE_NAMES:
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
