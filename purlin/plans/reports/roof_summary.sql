-- Planning figures per site model.
WITH lengths(unit, metres) AS (VALUES ('inch', 0.0254::DOUBLE), ('foot', 0.3048), ('meter', 1)),
angles(unit, degrees) AS (VALUES ('degree', 1), ('radian', 180 / pi())),
planes AS (
    SELECT source_file_name,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), counted AS (
    SELECT source_file_name, count(*) AS planes, sum(list_count(plane.penetrations)) AS penetrations
    FROM planes
    GROUP BY ALL
), sized AS (
    SELECT source_file_name, sum(plane.area) AS area,
        sum(plane.area * plane.pitchAngle) FILTER (isfinite(plane.pitchAngle))
            / sum(plane.area) FILTER (isfinite(plane.pitchAngle)) AS pitch,
        first(plane.roofMaterialType ORDER BY plane.area DESC, building_index, plane_index)
            AS main_material
    FROM planes
    WHERE isfinite(plane.area) AND plane.area > 0
    GROUP BY ALL
)
SELECT source_file_name, roof_id,
    coalesce(list_count(site_model.buildings), 0) AS building_count,
    coalesce(planes, 0) AS plane_count,
    coalesce(penetrations, 0)::BIGINT AS penetration_count,
    coalesce(list_count(site_model.obstructions), 0) AS obstruction_count,
    area * metres ^ 2 AS area_m2, pitch * degrees AS mean_pitch_degrees, main_material
FROM site_models
LEFT JOIN counted USING (source_file_name)
LEFT JOIN sized USING (source_file_name)
LEFT JOIN lengths ON lengths.unit = lower(site_model.units.area)
LEFT JOIN angles ON angles.unit = lower(site_model.units.angle)
