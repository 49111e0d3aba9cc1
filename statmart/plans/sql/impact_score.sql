WITH f AS (
    SELECT * FROM raw_player_stats
    WHERE batch_id = 52
    QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY line_no, source_file) = 1
)
SELECT player_id, team_id,
       CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan' THEN CAST(pts + reb + ast + stl + blk - tov AS DOUBLE) / min END
           AS player_impact_score
FROM f
