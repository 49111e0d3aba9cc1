-- Exact number of different players listed up to each week, per team and for all teams (NULL).
WITH firsts AS (
    SELECT team_id, player_id, min(batch_id) AS since FROM raw_player_stats
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, player_id, min(batch_id) FROM raw_player_stats WHERE player_id IS NOT NULL GROUP BY player_id
),
weeks AS (
    SELECT DISTINCT batch_id, team_id FROM raw_player_stats WHERE team_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT batch_id, NULL FROM raw_player_stats
)
SELECT batch_id, w.team_id, count(player_id) AS players_to_date
FROM weeks w LEFT JOIN firsts f ON f.team_id IS NOT DISTINCT FROM w.team_id AND f.since <= w.batch_id
GROUP BY batch_id, w.team_id
