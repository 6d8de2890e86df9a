"""Extract all four kinds of ring in a site model into one table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from purlin.operators.flatten import Documents, Level, identity_mapping, unnest
from purlin.operators.frames import union_all
from purlin.tables import INTERIOR_RINGS, OBSTRUCTIONS, PENETRATIONS, PLANES


@dataclass(frozen=True)
class _RingKind:
    name: str
    level: Level
    ring: str
    plane_id: str | None = "plane.id"
    owner_id: str | None = None


_RING_KINDS = (
    _RingKind("exterior", PLANES, "plane.polygon.exteriorRing"),
    _RingKind("interior", INTERIOR_RINGS, "ring"),
    _RingKind(
        "penetration", PENETRATIONS, "penetration.ring", owner_id="penetration.id"
    ),
    _RingKind("obstruction", OBSTRUCTIONS, "obstruction.ring", None, "obstruction.id"),
)


def extract_rings(documents: Documents, edge_fields: Sequence[str]) -> DataFrame:
    """Return one row per non-null ring, with its ``winding_direction`` and ``edges`` array.

    ``ring_path`` is the path relative to the site model, such as ``obstructions[3].ring``.
    ``owner_id`` is the id of its penetration or obstruction. The four kinds are stored in different
    Parquet columns, so scanning them separately rereads only the ids.
    """

    def extract_by_kind(kind: _RingKind) -> DataFrame:
        index_columns = [level.index for level in kind.level.chain]
        id_fields = {"mounting_plane_id": kind.plane_id, "owner_id": kind.owner_id}
        columns = {
            **identity_mapping("source_file_name", "roof_id", *index_columns),
            **{name: field for name, field in id_fields.items() if field},
            "ring": kind.ring,
        }
        subfields = ["windingDirection", *(f"edges.{field}" for field in edge_fields)]
        rings_df = unnest(
            documents,
            kind.level,
            columns,
            only=[f"{kind.ring}.{field}" for field in subfields],
        )
        path_template = ".".join(f"{level.items}[%s]" for level in kind.level.chain)
        path_template = path_template.removeprefix(
            "site_model."
        ) + kind.ring.removeprefix(kind.level.name)
        return rings_df.filter("ring IS NOT NULL").selectExpr(
            "source_file_name",
            f"format_string('{path_template}', {', '.join(index_columns)}) AS ring_path",
            f"'{kind.name}' AS ring_kind",
            "roof_id",
            *(
                name if field else f"bigint(NULL) AS {name}"
                for name, field in id_fields.items()
            ),
            "ring.windingDirection AS winding_direction",
            "ring.edges",
        )

    return union_all(map(extract_by_kind, _RING_KINDS))
