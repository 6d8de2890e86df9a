-- The obstruction table of the archive, which must survive a round trip through CSV.
SELECT DISTINCT
    o.id AS site_model_obstruction_id,
    roof_id,
    o.center.x AS center_x,
    o.center.y AS center_y,
    o.center.z AS center_z,
    o.featureName AS feature_name,
    o.radius AS radius,
    o.shapeType AS shape_type
FROM site_models, unnest(site_model.obstructions) AS obstructions(o)
