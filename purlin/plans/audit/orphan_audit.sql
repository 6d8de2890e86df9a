-- Loaded rows whose parent, or all of whose children, are missing.
WITH unmatched(finding, source_file_name, mounting_plane_id) AS (
    SELECT 'roof_without_planes', source_file_name, NULL
    FROM loaded_roofs ANTI JOIN loaded_planes USING (source_file_name)
    UNION ALL
    SELECT 'plane_without_roof', source_file_name, mounting_plane_id
    FROM loaded_planes ANTI JOIN loaded_roofs USING (source_file_name)
    UNION ALL
    SELECT 'plane_without_edges', source_file_name, mounting_plane_id
    FROM loaded_planes ANTI JOIN loaded_edges USING (source_file_name, mounting_plane_id)
    UNION ALL
    SELECT 'edge_without_plane', source_file_name, mounting_plane_id
    FROM loaded_edges ANTI JOIN loaded_planes USING (source_file_name, mounting_plane_id)
)
SELECT *, count(*) AS row_count FROM unmatched GROUP BY ALL
