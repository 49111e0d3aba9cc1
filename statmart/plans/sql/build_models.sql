-- Team summary of week 52: the player-team rows pair each enriched row with every
-- score of the same player, then group by team name and coach name.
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
)
-- Means round half away from zero from exact values: with U the sum in its smallest
-- unit and n the count, the result in hundredths is sign(U) * floor((2|U|k + n) / 2n).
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
ORDER BY avg_player_impact DESC NULLS FIRST, team_name ASC NULLS FIRST, coach_name ASC NULLS FIRST
