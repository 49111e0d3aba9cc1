SELECT source_file, line_no, team_id FROM raw_player_stats WHERE batch_id = 52 AND player_id IS NULL
