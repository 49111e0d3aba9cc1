SELECT max(loaded_at) AS latest,
       CASE WHEN max(loaded_at) IS NULL THEN 'error'
            WHEN TIMESTAMP '2026-10-11 00:00:00' - max(loaded_at) <= INTERVAL 3 DAY THEN 'pass'
            WHEN TIMESTAMP '2026-10-11 00:00:00' - max(loaded_at) <= INTERVAL 7 DAY THEN 'warn'
            ELSE 'error' END AS status
FROM raw_player_stats
