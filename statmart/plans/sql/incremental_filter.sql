SELECT * FROM raw_player_stats
WHERE batch_id = 52
  AND ((SELECT max(loaded_at) FROM raw_player_stats WHERE batch_id <= 51) IS NULL
       OR loaded_at > (SELECT max(loaded_at) FROM raw_player_stats WHERE batch_id <= 51))
