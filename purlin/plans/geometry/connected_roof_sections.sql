-- The planes that each plane reaches over shared segments.
WITH RECURSIVE used AS (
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
), joins AS (
    SELECT DISTINCT source_file_name, a.plane AS reached, b.plane AS further
    FROM members AS a JOIN members AS b USING (source_file_name, low, high)
), reach(source_file_name, mounting_plane_id, reached) AS (
    SELECT source_file_name, plane, plane FROM members
    UNION
    SELECT source_file_name, mounting_plane_id, further
    FROM reach JOIN joins USING (source_file_name, reached)
)
SELECT source_file_name, mounting_plane_id, min(reached) AS section_id, count(*) AS section_size
FROM reach
GROUP BY ALL
