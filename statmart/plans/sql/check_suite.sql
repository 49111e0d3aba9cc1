-- Every declared check of week 52, as one report.
WITH f AS (
    SELECT * FROM raw_player_stats
    WHERE batch_id = 52
    QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY line_no, source_file) = 1
),
p AS (
    SELECT player_id, player_name FROM raw_players
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no) = 1
),
t AS (
    SELECT team_id, team_abbreviation FROM raw_teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1
),
c AS (
    SELECT team_id, coach_id, first_name || ' ' || last_name AS coach_name
    FROM raw_coaches
    WHERE coach_type = 'Head Coach'
    QUALIFY row_number() OVER (PARTITION BY coach_id, team_id ORDER BY line_no) = 1
),
e AS (
    SELECT f.player_id, p.player_name, f.team_id, t.team_abbreviation, c.coach_id, c.coach_name,
           f.w_pct AS win_percentage, f.min AS minutes_played, f.fg_pct AS field_goal_pct,
           f.fg3_pct AS three_point_pct, f.ft_pct AS free_throw_pct, f.reb AS rebounds,
           f.ast AS assists, f.stl AS steals, f.blk AS blocks, f.tov AS turnovers,
           f.pts AS points, f.plus_minus, f.loaded_at
    FROM f
    LEFT JOIN p ON f.player_id = p.player_id
    LEFT JOIN t ON f.team_id = t.team_id
    LEFT JOIN c ON f.team_id = c.team_id
),
s AS (
    SELECT player_id, team_id, team_abbreviation, minutes_played, win_percentage,
           points, assists, steals, blocks, turnovers, rebounds,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(points AS DOUBLE) / minutes_played END AS points_per_minute,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(rebounds AS DOUBLE) / minutes_played END AS rebounds_per_minute,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(assists AS DOUBLE) / minutes_played END AS assists_per_minute,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(steals AS DOUBLE) / minutes_played END AS steals_per_minute,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(blocks AS DOUBLE) / minutes_played END AS blocks_per_minute,
           CASE WHEN minutes_played > 0 AND CAST(minutes_played AS VARCHAR) <> 'nan' THEN CAST(points + rebounds + assists + steals + blocks - turnovers AS DOUBLE) / minutes_played END AS player_impact_score,
           loaded_at
    FROM e
),
pt AS (
    SELECT e.player_id, e.team_id, e.team_abbreviation, n.team_name, e.coach_name,
           e.minutes_played, e.win_percentage, e.points, e.assists, e.steals, e.blocks,
           e.turnovers, e.rebounds, s.player_impact_score, e.loaded_at
    FROM e
    LEFT JOIN team_names n ON e.team_abbreviation = n.team_abbreviation
    LEFT JOIN s ON s.player_id = e.player_id
),
g AS (
    SELECT team_name, coach_name,
           count(DISTINCT player_id) AS total_players,
           sum(win_percentage) AS ws, count(win_percentage) AS wn,
           sum(CAST(player_impact_score AS DECIMAL(30,12))) AS isum,
           count(player_impact_score) AS inn,
           sum(points) AS t_points,
           sum(rebounds) AS t_rebounds,
           sum(assists) AS t_assists,
           sum(steals) AS t_steals,
           sum(blocks) AS t_blocks,
           sum(turnovers) AS t_turnovers
    FROM pt
    GROUP BY team_name, coach_name
),
summary AS (
SELECT team_name, coach_name, total_players,
       CASE WHEN wn > 0 THEN sign(ws) * ((20 * abs(CAST(ws * 1000 AS HUGEINT)) + wn) // (2 * wn)) / 100.0 END AS win_pct,
       CASE WHEN inn > 0 THEN sign(isum) * ((200 * abs(CAST(isum * 1000000000000 AS HUGEINT)) + inn * 1000000000000)
                                            // (2 * inn * 1000000000000)) / 100.0 END AS avg_player_impact,
       CAST(round(t_points, 2) AS DECIMAL(38,2)) AS avg_total_points,
       CAST(round(t_rebounds, 2) AS DECIMAL(38,2)) AS avg_total_rebounds,
       CAST(round(t_assists, 2) AS DECIMAL(38,2)) AS avg_total_assists,
       CAST(round(t_steals, 2) AS DECIMAL(38,2)) AS avg_total_steals,
       CAST(round(t_blocks, 2) AS DECIMAL(38,2)) AS avg_total_blocks,
       CAST(round(t_turnovers, 2) AS DECIMAL(38,2)) AS avg_total_turnovers,
       TIMESTAMP '2026-10-11 00:00:00' AS loaded_at
FROM g
),
raw_fact AS (SELECT * FROM raw_player_stats WHERE batch_id = 52),
stg_fact AS (
    SELECT player_id, team_id, w_pct AS win_percentage, min AS minutes_played, reb AS rebounds, ast AS assists,
           stl AS steals, blk AS blocks, tov AS turnovers, pts AS points
    FROM raw_fact
),
raw_coaches_dim AS (
    SELECT team_id, coach_id, first_name, last_name FROM raw_coaches
    WHERE coach_type = 'Head Coach'
    QUALIFY row_number() OVER (PARTITION BY coach_id, team_id ORDER BY line_no) = 1
),
counts AS (
    SELECT 'raw_fact' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE player_id IS NULL) AS failures FROM raw_fact
    UNION ALL SELECT 'raw_fact' AS table_name, 'team_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM raw_fact
    UNION ALL SELECT 'raw_fact', 'player_id', 'relationships', count(*) FROM raw_fact x WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_players y WHERE y.player_id = x.player_id)
    UNION ALL SELECT 'raw_fact', 'team_id', 'relationships', count(*) FROM raw_fact x WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_teams y WHERE y.team_id = x.team_id)
    UNION ALL SELECT 'raw_players' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE player_id IS NULL) AS failures FROM raw_players
    UNION ALL SELECT 'raw_players', 'player_id', 'unique', (SELECT count(*) FROM (SELECT player_id FROM raw_players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1))
    UNION ALL SELECT 'raw_teams' AS table_name, 'team_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM raw_teams
    UNION ALL SELECT 'raw_teams', 'team_id', 'unique', (SELECT count(*) FROM (SELECT team_id FROM raw_teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1))
    UNION ALL SELECT 'raw_coaches' AS table_name, 'coach_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE coach_id IS NULL) AS failures FROM raw_coaches_dim
    UNION ALL SELECT 'raw_coaches', 'coach_id', 'unique', (SELECT count(*) FROM (SELECT coach_id FROM raw_coaches_dim WHERE coach_id IS NOT NULL GROUP BY coach_id HAVING count(*) > 1))
    UNION ALL SELECT 'raw_coaches', 'team_id', 'relationships', count(*) FROM raw_coaches_dim x WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_teams y WHERE y.team_id = x.team_id)
    UNION ALL SELECT 'seed' AS table_name, 'team_abbreviation' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_abbreviation IS NULL) AS failures FROM team_names
    UNION ALL SELECT 'seed', 'team_abbreviation', 'unique', (SELECT count(*) FROM (SELECT team_abbreviation FROM team_names WHERE team_abbreviation IS NOT NULL GROUP BY team_abbreviation HAVING count(*) > 1))
    UNION ALL SELECT 'stg_fact' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE player_id IS NULL) AS failures FROM stg_fact
    UNION ALL SELECT 'stg_fact', 'player_id', 'unique', (SELECT count(*) FROM (SELECT player_id FROM stg_fact WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_fact' AS table_name, 'team_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM stg_fact
    UNION ALL SELECT 'stg_fact', 'points', 'at_least_0', count(*) FILTER (WHERE points < 0) FROM stg_fact
    UNION ALL SELECT 'stg_fact', 'rebounds', 'at_least_0', count(*) FILTER (WHERE rebounds < 0) FROM stg_fact
    UNION ALL SELECT 'stg_fact', '*', 'not_negative', count(*) FILTER (WHERE coalesce(points < 0, false) OR coalesce(rebounds < 0, false) OR coalesce(assists < 0, false) OR coalesce(steals < 0, false) OR coalesce(blocks < 0, false) OR coalesce(turnovers < 0, false)) FROM stg_fact
    UNION ALL SELECT 'stg_players' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE player_id IS NULL) AS failures FROM raw_players
    UNION ALL SELECT 'stg_players', 'player_id', 'unique', (SELECT count(*) FROM (SELECT player_id FROM raw_players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_teams' AS table_name, 'team_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM raw_teams
    UNION ALL SELECT 'stg_teams', 'team_id', 'unique', (SELECT count(*) FROM (SELECT team_id FROM raw_teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_coaches' AS table_name, 'coach_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE coach_id IS NULL) AS failures FROM raw_coaches_dim
    UNION ALL SELECT 'stg_coaches', 'coach_id', 'unique', (SELECT count(*) FROM (SELECT coach_id FROM raw_coaches_dim WHERE coach_id IS NOT NULL GROUP BY coach_id HAVING count(*) > 1))
    UNION ALL SELECT 'enriched' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE player_id IS NULL) AS failures FROM e
    UNION ALL SELECT 'enriched' AS table_name, 'team_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM e
    UNION ALL SELECT 'team_summary', 'avg_total_points', 'at_least_0', count(*) FILTER (WHERE avg_total_points < 0) FROM summary
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
UNION ALL
SELECT 'raw_fact', 'loaded_at', 'freshness',
       CAST(CASE WHEN status = 'pass' THEN 0 ELSE 1 END AS BIGINT), status
FROM (
    SELECT CASE WHEN max(loaded_at) IS NULL THEN 'error'
                WHEN TIMESTAMP '2026-10-11 00:00:00' - max(loaded_at) <= INTERVAL 3 DAY THEN 'pass'
                WHEN TIMESTAMP '2026-10-11 00:00:00' - max(loaded_at) <= INTERVAL 7 DAY THEN 'warn'
                ELSE 'error' END AS status
    FROM raw_fact
)
