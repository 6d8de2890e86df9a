-- The distinct loaded planes in square metres, metres and degrees.
WITH lengths(unit, metres) AS (VALUES ('inch', 0.0254::DOUBLE), ('foot', 0.3048), ('meter', 1)),
angles(unit, degrees) AS (VALUES ('degree', 1), ('radian', 180 / pi())),
roofs AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND date_created >= '0001'
        THEN try_cast(date_created AS TIMESTAMPTZ)
    END AS created_at
    FROM (SELECT DISTINCT * FROM loaded_roofs)
)
SELECT source_file_name, planes.roof_id, mounting_plane_id,
    CASE WHEN isfinite(area) THEN area * of_area.metres ^ 2 END AS area_m2,
    CASE WHEN isfinite(pitch_angle) THEN pitch_angle * degrees END AS pitch_degrees,
    CASE WHEN isfinite(azimuth_angle) THEN azimuth_angle * degrees END AS azimuth_degrees,
    CASE WHEN isfinite(centroid_x) THEN centroid_x * of_length.metres END AS centroid_x_m,
    CASE WHEN isfinite(centroid_y) THEN centroid_y * of_length.metres END AS centroid_y_m,
    CASE WHEN isfinite(centroid_z) THEN centroid_z * of_length.metres END AS centroid_z_m,
    created_at
FROM (SELECT DISTINCT * FROM loaded_planes) AS planes
LEFT JOIN roofs USING (source_file_name)
LEFT JOIN lengths AS of_length ON of_length.unit = lower(site_model_unit_length)
LEFT JOIN lengths AS of_area ON of_area.unit = lower(site_model_unit_area)
LEFT JOIN angles ON angles.unit = lower(site_model_unit_angle)
