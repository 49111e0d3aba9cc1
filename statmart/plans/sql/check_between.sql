SELECT source_file, line_no, pts AS points FROM raw_player_stats WHERE batch_id = 52 AND pts < 0
