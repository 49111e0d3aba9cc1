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
)
SELECT f.player_id, f.team_id, c.coach_id, c.coach_name FROM f LEFT JOIN c ON f.team_id = c.team_id
