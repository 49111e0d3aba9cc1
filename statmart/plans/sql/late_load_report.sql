SELECT batch_id, team_id, source_file, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at IS NULL) AS unstamped,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2025-10-12 00:00:00' + batch_id * INTERVAL 7 DAY) AS late
FROM raw_player_stats
GROUP BY batch_id, team_id, source_file
HAVING count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2025-10-12 00:00:00' + batch_id * INTERVAL 7 DAY) > 0
    OR count(*) FILTER (WHERE loaded_at IS NULL) > 0
