SELECT * FROM raw_player_stats WHERE batch_id = 52
