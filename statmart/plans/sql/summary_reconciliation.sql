-- Rows and points per week and team, from the raw fact to the rows that the team summary adds up.
WITH f AS (
    SELECT * FROM raw_player_stats
    QUALIFY row_number() OVER (PARTITION BY batch_id, player_id, team_id ORDER BY line_no, source_file) = 1
),
t AS (
    SELECT team_id, team_abbreviation FROM raw_teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1
),
c AS (
    SELECT team_id FROM raw_coaches WHERE coach_type = 'Head Coach'
    QUALIFY row_number() OVER (PARTITION BY coach_id, team_id ORDER BY line_no) = 1
),
e AS (
    SELECT f.batch_id, f.player_id, f.team_id, t.team_abbreviation, f.pts
    FROM f LEFT JOIN t ON f.team_id = t.team_id LEFT JOIN c ON f.team_id = c.team_id
),
s AS (
    SELECT e.batch_id, e.team_id, e.pts
    FROM e LEFT JOIN team_names n ON e.team_abbreviation = n.team_abbreviation
    LEFT JOIN e x ON x.player_id = e.player_id AND x.batch_id = e.batch_id
),
stages AS (
    SELECT 1 AS stage, batch_id, team_id, pts FROM raw_player_stats
    UNION ALL SELECT 2, batch_id, team_id, pts FROM f
    UNION ALL SELECT 3, batch_id, team_id, pts FROM e
    UNION ALL SELECT 4, batch_id, team_id, pts FROM s
)
SELECT batch_id, team_id,
       count(*) FILTER (stage = 1) AS raw_rows, count(*) FILTER (stage = 2) AS fact_rows,
       count(*) FILTER (stage = 3) AS enriched_rows, count(*) FILTER (stage = 4) AS summary_rows,
       CAST(sum(pts) FILTER (stage = 1) AS DECIMAL(38,3)) AS raw_points,
       CAST(sum(pts) FILTER (stage = 2) AS DECIMAL(38,3)) AS fact_points,
       CAST(sum(pts) FILTER (stage = 3) AS DECIMAL(38,3)) AS enriched_points,
       CAST(sum(pts) FILTER (stage = 4) AS DECIMAL(38,3)) AS summary_points
FROM stages GROUP BY batch_id, team_id
