-- The area of each roof's latest model, by material and compass sector.
WITH lengths(unit, metres) AS (VALUES ('inch', 0.0254::DOUBLE), ('foot', 0.3048), ('meter', 1)),
angles(unit, degrees) AS (VALUES ('degree', 1), ('radian', 180 / pi())),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND date_created >= '0001'
        THEN try_cast(date_created AS TIMESTAMPTZ)
    END AS created_at
    FROM site_models
), latest AS (
    SELECT * FROM dated
    WHERE roof_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY roof_id ORDER BY created_at DESC NULLS LAST, source_file_name DESC
    ) = 1
), planes AS (
    SELECT roof_id, site_model.units AS units,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM latest,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), measured AS (
    SELECT roof_id, plane.roofMaterialType AS stated, plane.area * metres ^ 2 AS area,
        (plane.azimuthAngle * degrees) % 360 + 360 AS heading
    FROM planes
    JOIN lengths ON lengths.unit = lower(units.area)
    JOIN angles ON angles.unit = lower(units.angle)
    WHERE isfinite(plane.area) AND plane.area > 0 AND isfinite(plane.azimuthAngle)
)
SELECT CASE WHEN lower(stated) NOT IN ('none', 'null') THEN stated END AS material,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][floor((heading + 22.5) / 45)::INTEGER % 8 + 1]
        AS sector,
    count(*) AS plane_count, count(DISTINCT roof_id) AS roof_count, sum(area) AS area_m2
FROM measured
GROUP BY ALL
