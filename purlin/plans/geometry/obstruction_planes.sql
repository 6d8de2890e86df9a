-- The planes under each obstruction, found by testing every plane of its document.
WITH planes AS (
    SELECT source_file_name,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), outlines AS (
    SELECT *, list_transform(plane.polygon.exteriorRing.edges, lambda e: e.startPoint) AS corners
    FROM planes
), obstructions AS (
    SELECT source_file_name, (n - 1)::INTEGER AS obstruction_index, item.id AS obstruction_id,
        item.center.x AS px, item.center.y AS py
    FROM site_models, unnest(site_model.obstructions) WITH ORDINALITY AS items(item, n)
    WHERE item IS NOT NULL
), beneath AS (
    SELECT source_file_name, obstruction_index, count(*) AS plane_count, first(plane.id ORDER BY
        CASE WHEN isfinite(plane.centroid.z) THEN plane.centroid.z END DESC NULLS LAST,
        building_index, plane_index
    ) AS mounting_plane_id
    FROM obstructions JOIN outlines USING (source_file_name)
    WHERE isfinite(px) AND isfinite(py) AND len(corners) >= 3
        AND len(list_filter(corners, lambda c: isfinite(c.x) AND isfinite(c.y))) = len(corners)
        AND len(list_filter(list_zip(corners, corners[2:] || corners[:1]), lambda side:
            (side[1].y > py) <> (side[2].y > py) AND px < side[1].x
                + (py - side[1].y) * (side[2].x - side[1].x) / nullif(side[2].y - side[1].y, 0)
        )) % 2 = 1
    GROUP BY ALL
)
SELECT source_file_name, obstruction_index, obstruction_id,
    coalesce(plane_count, 0) AS plane_count, mounting_plane_id
FROM obstructions LEFT JOIN beneath USING (source_file_name, obstruction_index)
