-- Team summary figures that differ between the first and the last landed row per player and team.
WITH f AS (
    SELECT 0 AS v, * FROM (SELECT * FROM raw_player_stats
    QUALIFY row_number() OVER (PARTITION BY batch_id, player_id, team_id ORDER BY line_no, source_file) = 1)
    UNION ALL
    SELECT 1 AS v, * FROM (SELECT * FROM raw_player_stats
    QUALIFY row_number() OVER (PARTITION BY batch_id, player_id, team_id ORDER BY line_no DESC, source_file DESC) = 1)
),
t AS (
    SELECT team_id, team_abbreviation FROM raw_teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1
),
c AS (
    SELECT team_id, first_name || ' ' || last_name AS coach_name FROM raw_coaches WHERE coach_type = 'Head Coach'
    QUALIFY row_number() OVER (PARTITION BY coach_id, team_id ORDER BY line_no) = 1
),
e AS (
    SELECT f.*, t.team_abbreviation, c.coach_name,
           CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan'
                THEN CAST(CAST(pts + reb + ast + stl + blk - tov AS DOUBLE) / min AS DECIMAL(30,12)) END AS score
    FROM f LEFT JOIN t ON f.team_id = t.team_id LEFT JOIN c ON f.team_id = c.team_id
),
g AS (
    SELECT e.v, e.batch_id, n.team_name, e.coach_name, sum(e.w_pct) AS ws, count(e.w_pct) AS wn,
           sum(s.score) AS ss, count(s.score) AS sn, sum(e.pts) AS pts, sum(e.reb) AS reb, sum(e.ast) AS ast,
           sum(e.stl) AS stl, sum(e.blk) AS blk, sum(e.tov) AS tov
    FROM e LEFT JOIN team_names n ON e.team_abbreviation = n.team_abbreviation
    LEFT JOIN e s ON s.player_id = e.player_id AND s.batch_id = e.batch_id AND s.v = e.v
    GROUP BY ALL
),
-- Means are rounded half away from zero from exact values, in hundredths.
m AS (
    SELECT v, batch_id, team_name, coach_name, unnest([
        {'measure': 'win_pct', 'x': CAST(CASE WHEN wn > 0 THEN sign(ws) * ((20 * abs(CAST(ws * 1000 AS HUGEINT)) + wn) // (2 * wn)) / 100.0 END AS DOUBLE)},
        {'measure': 'avg_player_impact', 'x': CAST(CASE WHEN sn > 0 THEN sign(ss) * ((200 * abs(CAST(ss * 1000000000000 AS HUGEINT)) + sn * 1000000000000)
                                            // (2 * sn * 1000000000000)) / 100.0 END AS DOUBLE)},
        {'measure': 'avg_total_points', 'x': CAST(round(pts, 2) AS DOUBLE)},
        {'measure': 'avg_total_rebounds', 'x': CAST(round(reb, 2) AS DOUBLE)},
        {'measure': 'avg_total_assists', 'x': CAST(round(ast, 2) AS DOUBLE)},
        {'measure': 'avg_total_steals', 'x': CAST(round(stl, 2) AS DOUBLE)},
        {'measure': 'avg_total_blocks', 'x': CAST(round(blk, 2) AS DOUBLE)},
        {'measure': 'avg_total_turnovers', 'x': CAST(round(tov, 2) AS DOUBLE)}], recursive := true)
    FROM g
)
SELECT batch_id, team_name, coach_name, measure,
       max(x) FILTER (v = 0) AS published, max(x) FILTER (v = 1) AS corrected
FROM m GROUP BY ALL HAVING max(x) FILTER (v = 0) IS DISTINCT FROM max(x) FILTER (v = 1)
