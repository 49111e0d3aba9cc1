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
)
SELECT e.player_id, e.team_id, e.coach_id, s.team_id AS score_team_id, s.player_impact_score
FROM e LEFT JOIN s ON s.player_id = e.player_id
