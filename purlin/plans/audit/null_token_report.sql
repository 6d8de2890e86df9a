-- Texts in the loaded tables that look like a null.
WITH cells AS (
    SELECT 'loaded_roofs' AS table_name, column_name, token
    FROM loaded_roofs UNPIVOT (token FOR column_name IN (
        source_file_name, version, date_created,
        site_model_unit_angle, site_model_unit_area, site_model_unit_length
    ))
    UNION ALL
    SELECT 'loaded_planes', column_name, token
    FROM loaded_planes UNPIVOT (token FOR column_name IN (source_file_name, roof_material_type))
    UNION ALL
    SELECT 'loaded_edges', column_name, token
    FROM loaded_edges UNPIVOT (token FOR column_name IN (
        source_file_name, bearing_vector, edge_condition, siding_material,
        polygon_exterior_ring_winding_direction
    ))
)
SELECT *, count(*) AS row_count, lower(token) IN ('none', 'null') AS is_cleaned
FROM cells
WHERE lower(trim(token, ' ')) IN ('none', 'null', '')
GROUP BY ALL
