-- The pairs of planes that have whole segments in common.
WITH used AS (
    SELECT *,
        [start_point_x + 0, start_point_y + 0, start_point_z + 0] AS s,
        [end_point_x + 0, end_point_y + 0, end_point_z + 0] AS e
    FROM loaded_edges
    WHERE len(list_filter(s || e, lambda c: isfinite(c))) = 6 AND s <> e
        AND mounting_plane_id IS NOT NULL
), members AS (
    SELECT DISTINCT source_file_name, least(s, e) AS low, greatest(s, e) AS high,
        mounting_plane_id AS plane
    FROM used
)
SELECT source_file_name, a.plane AS plane_a, b.plane AS plane_b, count(*) AS shared_segments,
    sum(sqrt((low[1] - high[1]) ^ 2 + (low[2] - high[2]) ^ 2 + (low[3] - high[3]) ^ 2))
        AS shared_length
FROM members AS a JOIN members AS b USING (source_file_name, low, high)
WHERE a.plane < b.plane
GROUP BY ALL
