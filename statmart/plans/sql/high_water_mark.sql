SELECT max(loaded_at) AS mark FROM raw_player_stats WHERE batch_id <= 51
