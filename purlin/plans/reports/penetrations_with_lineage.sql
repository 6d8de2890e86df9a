-- Every penetration with the obstruction that it names.
WITH planes AS (
    SELECT source_file_name, roof_id,
        (b - 1)::INTEGER AS building_index, (p - 1)::INTEGER AS plane_index, plane
    FROM site_models,
        unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b),
        unnest(building.mountingPlanes) WITH ORDINALITY AS ps(plane, p)
    WHERE plane IS NOT NULL
), causes AS (
    SELECT source_file_name, cause.id AS obstruction_id, cause
    FROM site_models, unnest(site_model.obstructions) WITH ORDINALITY AS items(cause, n)
    QUALIFY row_number() OVER (PARTITION BY source_file_name, cause.id ORDER BY n) = 1
), penetrations AS (
    SELECT source_file_name, building_index, plane_index, (n - 1)::INTEGER AS penetration_index,
        roof_id, plane.id AS mounting_plane_id, item.id AS penetration_id,
        item.obstructionId AS obstruction_id
    FROM planes, unnest(plane.penetrations) WITH ORDINALITY AS items(item, n)
    WHERE item IS NOT NULL
)
SELECT penetrations.*, cause IS NOT NULL AS resolved, cause.featureName AS feature_name,
    cause.shapeType AS shape_type
FROM penetrations LEFT JOIN causes USING (source_file_name, obstruction_id)
