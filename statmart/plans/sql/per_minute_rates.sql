WITH f AS (
    SELECT * FROM raw_player_stats
    WHERE batch_id = 52
    QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY line_no, source_file) = 1
)
SELECT player_id, team_id,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(pts AS DOUBLE) / min END AS points_per_minute,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(reb AS DOUBLE) / min END AS rebounds_per_minute,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(ast AS DOUBLE) / min END AS assists_per_minute,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(stl AS DOUBLE) / min END AS steals_per_minute,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(blk AS DOUBLE) / min END AS blocks_per_minute
FROM f
