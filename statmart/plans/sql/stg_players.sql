SELECT player_id, player_name, nickname, age, TIMESTAMP '2026-10-11 00:00:00' AS loaded_at FROM raw_players
