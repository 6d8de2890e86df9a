-- Each edge's place in the walk around its plane.
WITH RECURSIVE used AS (
    SELECT *,
        [start_point_x + 0, start_point_y + 0, start_point_z + 0] AS s,
        [end_point_x + 0, end_point_y + 0, end_point_z + 0] AS e
    FROM loaded_edges
    WHERE len(list_filter(s || e, lambda c: isfinite(c))) = 6 AND s <> e
        AND mounting_plane_id IS NOT NULL
), edges AS (
    SELECT DISTINCT source_file_name, mounting_plane_id, s, e FROM used
), unbranched AS (
    SELECT source_file_name, mounting_plane_id, min(s) AS origin, count(*) AS size
    FROM edges
    GROUP BY ALL
    HAVING count(DISTINCT s) = count(*) AND count(DISTINCT e) = count(*)
), walk AS (
    SELECT edges.*, origin, size, 0 AS ring_position
    FROM edges JOIN unbranched USING (source_file_name, mounting_plane_id)
    WHERE s = origin
    UNION ALL
    SELECT edges.*, origin, size, ring_position + 1
    FROM edges JOIN walk USING (source_file_name, mounting_plane_id)
    WHERE edges.s = walk.e AND edges.s <> origin
), rings AS (
    SELECT * FROM walk
    QUALIFY bool_or(e = origin AND ring_position = size - 1)
        OVER (PARTITION BY source_file_name, mounting_plane_id)
)
SELECT source_file_name, mounting_plane_id,
    s[1] AS start_point_x, s[2] AS start_point_y, s[3] AS start_point_z,
    e[1] AS end_point_x, e[2] AS end_point_y, e[3] AS end_point_z, ring_position
FROM edges LEFT JOIN rings USING (source_file_name, mounting_plane_id, s, e)
