-- Whether each ring closes, and which way it winds.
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
), measured AS (
    SELECT source_file_name, ring_path, lower(windingDirection) AS stated,
        coalesce(len(edges), 0)::INTEGER AS edge_count,
        len(edges) >= 3 AND len(list_filter(edges, lambda e:
            isfinite(e.startPoint.x) AND isfinite(e.startPoint.y) AND isfinite(e.startPoint.z)
            AND isfinite(e.endPoint.x) AND isfinite(e.endPoint.y) AND isfinite(e.endPoint.z)
        )) = len(edges) AS is_complete,
        len(list_filter(edges, lambda e, i: e.endPoint = edges[i % len(edges) + 1].startPoint))
            = len(edges) AS is_chained,
        list_sum(list_transform(edges, lambda e:
            e.startPoint.x * e.endPoint.y - e.startPoint.y * e.endPoint.x)) / 2 AS area
    FROM (SELECT source_file_name, ring_path, unnest(ring) FROM rings WHERE ring IS NOT NULL)
)
SELECT source_file_name, ring_path, edge_count,
    CASE WHEN is_complete IS NOT TRUE THEN 'incomplete' WHEN is_chained THEN 'closed' ELSE 'open'
    END AS status,
    CASE WHEN status = 'closed' AND area > 1e-6 THEN 'CounterClockwise'
        WHEN status = 'closed' AND area < -1e-6 THEN 'Clockwise'
    END AS winding,
    CASE WHEN stated IN ('clockwise', 'counterclockwise') THEN stated = lower(winding)
    END AS winding_agrees
FROM measured
