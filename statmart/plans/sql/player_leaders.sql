-- Top 10 players of every week in each measure, ties included.
WITH f AS (
    SELECT * FROM raw_player_stats
    QUALIFY row_number() OVER (PARTITION BY batch_id, player_id, team_id ORDER BY line_no, source_file) = 1
),
v AS (
    SELECT batch_id, player_id, team_id, unnest([
               {'measure': 'points', 'value': CAST(pts AS DOUBLE)}, {'measure': 'rebounds', 'value': CAST(reb AS DOUBLE)},
               {'measure': 'assists', 'value': CAST(ast AS DOUBLE)}, {'measure': 'steals', 'value': CAST(stl AS DOUBLE)},
               {'measure': 'blocks', 'value': CAST(blk AS DOUBLE)},
               {'measure': 'player_impact_score',
                'value': CASE WHEN min > 0 AND CAST(min AS VARCHAR) <> 'nan'
                              THEN CAST(pts + reb + ast + stl + blk - tov AS DOUBLE) / min END}], recursive := true)
    FROM f WHERE player_id IS NOT NULL
),
better AS (
    SELECT *, rank() OVER (PARTITION BY batch_id, measure ORDER BY value DESC) AS position FROM v WHERE value IS NOT NULL
),
p AS (SELECT * FROM raw_players QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no) = 1),
t AS (SELECT * FROM raw_teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1)
SELECT batch_id, measure, CAST(position AS INTEGER) AS position, b.player_id, player_name, b.team_id, team_abbreviation, value
FROM better b LEFT JOIN p ON p.player_id = b.player_id LEFT JOIN t ON t.team_id = b.team_id
WHERE position <= 10
