SELECT player_id, player_name, nullif(nickname, '') AS nickname, age, line_no FROM raw_players
