SELECT * FROM raw_player_stats
