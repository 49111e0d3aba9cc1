SELECT * FROM raw_players
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no) = 1
