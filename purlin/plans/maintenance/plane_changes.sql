-- The planes that differ between successive models of a roof.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND date_created >= '0001'
        THEN try_cast(date_created AS TIMESTAMPTZ)
    END AS created_at
    FROM site_models
), steps AS (
    SELECT source_file_name, roof_id, lag(source_file_name) OVER (
        PARTITION BY roof_id ORDER BY created_at, source_file_name
    ) AS previous_file
    FROM dated
    WHERE roof_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY previous_file IS NOT NULL
), planes AS (
    SELECT source_file_name AS file,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), firsts AS (
    SELECT file, plane.id AS mounting_plane_id, plane
    FROM planes
    WHERE plane.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file, plane.id ORDER BY building_index, plane_index) = 1
), earlier AS (
    SELECT steps.*, mounting_plane_id, plane AS was FROM steps JOIN firsts ON file = previous_file
), later AS (
    SELECT steps.*, mounting_plane_id, plane FROM steps JOIN firsts ON file = source_file_name
)
SELECT source_file_name, mounting_plane_id, roof_id, previous_file,
    CASE WHEN was IS NULL THEN 'added' WHEN plane IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    was.area AS old_area, plane.area AS new_area
FROM earlier FULL JOIN later USING (source_file_name, mounting_plane_id, roof_id, previous_file)
WHERE was IS NULL OR plane IS NULL
    OR was.area IS DISTINCT FROM plane.area
    OR was.pitchAngle IS DISTINCT FROM plane.pitchAngle
    OR was.azimuthAngle IS DISTINCT FROM plane.azimuthAngle
    OR was.roofMaterialType IS DISTINCT FROM plane.roofMaterialType
