-- Spells of each player with each team; up to one missed week does not end a spell.
WITH w AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n FROM (SELECT DISTINCT batch_id FROM raw_player_stats)
),
a AS (
    SELECT DISTINCT player_id, team_id, batch_id, n FROM raw_player_stats JOIN w USING (batch_id)
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL
),
starts AS (
    SELECT player_id, team_id, n FROM a
    WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.player_id = a.player_id AND b.team_id = a.team_id
                      AND b.n IN (a.n - 1, a.n - 2))
),
placed AS (
    SELECT a.*, (SELECT max(s.n) FROM starts s WHERE s.player_id = a.player_id AND s.team_id = a.team_id AND s.n <= a.n) AS start,
           EXISTS (SELECT 1 FROM a o WHERE o.player_id = a.player_id AND o.n = a.n AND o.team_id <> a.team_id) AS shared
    FROM a
)
SELECT player_id, team_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(*) AS weeks, count(*) FILTER (shared) AS shared_weeks
FROM placed GROUP BY player_id, team_id, start
