-- Each plane's stated area beside the area of its rings.
WITH lengths(unit, metres) AS (VALUES ('inch', 0.0254::DOUBLE), ('foot', 0.3048), ('meter', 1)),
planes AS (
    SELECT source_file_name, site_model.units AS units,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), rings AS (
    SELECT source_file_name, building_index, plane_index, 1 AS sign,
        plane.polygon.exteriorRing.edges AS edges
    FROM planes
    UNION ALL
    SELECT source_file_name, building_index, plane_index, -1, hole.edges
    FROM planes, unnest(plane.polygon.interiorRings) AS holes(hole)
    WHERE hole IS NOT NULL
), measured AS (
    SELECT *,
        len(edges) >= 3 AND len(list_filter(edges, lambda e:
            isfinite(e.startPoint.x) AND isfinite(e.startPoint.y) AND isfinite(e.startPoint.z)
            AND isfinite(e.endPoint.x) AND isfinite(e.endPoint.y) AND isfinite(e.endPoint.z)
        )) = len(edges) AS is_complete,
        len(list_filter(edges, lambda e, i: e.endPoint = edges[i % len(edges) + 1].startPoint))
            = len(edges) AS is_chained,
        list_sum(list_transform(edges, lambda e:
            e.startPoint.y * e.endPoint.z - e.startPoint.z * e.endPoint.y)) AS x,
        list_sum(list_transform(edges, lambda e:
            e.startPoint.z * e.endPoint.x - e.startPoint.x * e.endPoint.z)) AS y,
        list_sum(list_transform(edges, lambda e:
            e.startPoint.x * e.endPoint.y - e.startPoint.y * e.endPoint.x)) AS z
    FROM rings
), areas AS (
    SELECT source_file_name, building_index, plane_index, CASE
        WHEN bool_and((is_complete AND is_chained) IS TRUE)
        THEN sum(sign * sqrt(x * x + y * y + z * z) / 2)
    END AS net
    FROM measured
    GROUP BY ALL
)
SELECT source_file_name, building_index, plane_index, plane.id AS mounting_plane_id,
    plane.area AS stated_area, net * (of_length.metres / of_area.metres) ^ 2 AS computed_area,
    CASE WHEN isfinite(stated_area) AND isfinite(computed_area)
        THEN abs(stated_area - computed_area) <= 0.01 * abs(computed_area)
    END AS area_ok
FROM planes
JOIN areas USING (source_file_name, building_index, plane_index)
LEFT JOIN lengths AS of_length ON of_length.unit = lower(units.length)
LEFT JOIN lengths AS of_area ON of_area.unit = lower(units.area)
