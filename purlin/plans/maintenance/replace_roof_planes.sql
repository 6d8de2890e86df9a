-- The loaded planes, with those of every archived roof replaced by its latest model's.
WITH dated AS (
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
    SELECT source_file_name, roof_id,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM latest,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
)
SELECT * FROM loaded_planes ANTI JOIN latest USING (roof_id)
UNION ALL
SELECT source_file_name, roof_id, plane.id, plane.area, plane.azimuthAngle,
    unnest(plane.azimuthVector), unnest(plane.centroid), unnest(plane.coordinateSystem.xAxis),
    unnest(plane.coordinateSystem.yAxis), unnest(plane.coordinateSystem.zAxis),
    plane.pitchAngle, plane.roofMaterialType
FROM planes
