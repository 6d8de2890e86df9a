-- Every ring edge with its place in its document.
WITH planes AS (
    SELECT source_file_name, roof_id,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), placed AS (
    SELECT *, format('buildings[{}].mountingPlanes[{}]', building_index, plane_index) AS place
    FROM planes
), rings(source_file_name, roof_id, ring_path, ring_kind, mounting_plane_id, owner_id, ring) AS (
    SELECT source_file_name, roof_id, place || '.polygon.exteriorRing',
        'exterior', plane.id, NULL, plane.polygon.exteriorRing
    FROM placed
    UNION ALL
    SELECT source_file_name, roof_id, format('{}.polygon.interiorRings[{}]', place, n - 1),
        'interior', plane.id, NULL, item
    FROM placed, unnest(plane.polygon.interiorRings) WITH ORDINALITY AS items(item, n)
    UNION ALL
    SELECT source_file_name, roof_id, format('{}.penetrations[{}].ring', place, n - 1),
        'penetration', plane.id, item.id, item.ring
    FROM placed, unnest(plane.penetrations) WITH ORDINALITY AS items(item, n)
    UNION ALL
    SELECT source_file_name, roof_id, format('obstructions[{}].ring', n - 1),
        'obstruction', NULL, item.id, item.ring
    FROM site_models, unnest(site_model.obstructions) WITH ORDINALITY AS items(item, n)
)
SELECT source_file_name, ring_path, (n - 1)::INTEGER AS edge_index, ring_kind, roof_id,
    mounting_plane_id, owner_id, e.id AS edge_id,
    CASE WHEN lower(e.edgeCondition) NOT IN ('none', 'null') THEN e.edgeCondition END
        AS edge_condition,
    CASE WHEN lower(e.sidingMaterial) NOT IN ('none', 'null') THEN e.sidingMaterial END
        AS siding_material,
    CASE WHEN lower(ring.windingDirection) NOT IN ('none', 'null') THEN ring.windingDirection END
        AS winding_direction,
    e.startPoint.x AS start_point_x,
    e.startPoint.y AS start_point_y,
    e.startPoint.z AS start_point_z,
    e.endPoint.x AS end_point_x,
    e.endPoint.y AS end_point_y,
    e.endPoint.z AS end_point_z
FROM rings, unnest(ring.edges) WITH ORDINALITY AS edges(e, n)
WHERE e IS NOT NULL
