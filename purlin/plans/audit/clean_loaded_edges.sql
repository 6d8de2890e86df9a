-- The distinct loaded edges once null tokens are null.
WITH cleaned AS (
    SELECT * REPLACE (
        CASE WHEN lower(source_file_name) NOT IN ('none', 'null')
            THEN source_file_name
        END AS source_file_name,
        CASE WHEN lower(bearing_vector) NOT IN ('none', 'null')
            THEN bearing_vector
        END AS bearing_vector,
        CASE WHEN lower(edge_condition) NOT IN ('none', 'null')
            THEN edge_condition
        END AS edge_condition,
        CASE WHEN lower(siding_material) NOT IN ('none', 'null')
            THEN siding_material
        END AS siding_material,
        CASE WHEN lower(polygon_exterior_ring_winding_direction) NOT IN ('none', 'null')
            THEN polygon_exterior_ring_winding_direction
        END AS polygon_exterior_ring_winding_direction
    )
    FROM loaded_edges
)
SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL
