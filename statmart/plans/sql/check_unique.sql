SELECT player_id, count(*) AS n FROM raw_player_stats
WHERE batch_id = 52 AND player_id IS NOT NULL
GROUP BY player_id HAVING count(*) > 1
