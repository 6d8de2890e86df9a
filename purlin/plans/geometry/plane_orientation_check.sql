-- Stated pitches and azimuths that are more than a degree off their vectors.
WITH angles(unit, degrees) AS (VALUES ('degree', 1), ('radian', 180 / pi())),
planes AS (
    SELECT source_file_name, site_model.units AS units, site_model.northVector AS n,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), known AS (
    SELECT *, plane.coordinateSystem.zAxis AS up, plane.azimuthVector AS a
    FROM planes JOIN angles ON unit = lower(units.angle)
), findings AS (
    SELECT source_file_name, building_index, plane_index, 'pitch' AS measure,
        plane.pitchAngle * degrees AS stated_degrees,
        abs(stated_degrees - degrees(acos(up.z / sqrt(up.x ^ 2 + up.y ^ 2 + up.z ^ 2))))
            AS deviation
    FROM known
    WHERE isfinite(plane.pitchAngle + up.x + up.y + up.z) AND (up.x, up.y, up.z) <> (0, 0, 0)
    UNION ALL
    SELECT source_file_name, building_index, plane_index, 'azimuth',
        plane.azimuthAngle * degrees AS stated_degrees,
        180 - abs(180 - abs(
            stated_degrees - degrees(atan2(n.y * a.x - n.x * a.y, n.x * a.x + n.y * a.y))
        ) % 360)
    FROM known
    WHERE isfinite(plane.azimuthAngle + n.x + n.y + a.x + a.y)
        AND (n.x, n.y) <> (0, 0) AND (a.x, a.y) <> (0, 0)
)
SELECT * FROM findings WHERE deviation > 1
