-- Each building with its stated area beside the sum of its planes.
SELECT source_file_name, (b - 1)::INTEGER AS building_index, roof_id,
    building.isPrimaryBuilding AS is_primary, building.totalRoofArea AS stated_area,
    coalesce(list_count(building.mountingPlanes), 0) AS plane_count,
    list_sum([p.area FOR p IN building.mountingPlanes IF isfinite(p.area)]) AS plane_area,
    CASE WHEN isfinite(stated_area) AND isfinite(plane_area)
        THEN abs(plane_area - stated_area) <= 0.001 * abs(stated_area)
    END AS area_matches
FROM site_models, unnest(site_model.buildings) WITH ORDINALITY AS bs(building, b)
WHERE building IS NOT NULL
