SELECT player_id, team_id, w_pct AS win_percentage, min AS minutes_played,
       fg_pct AS field_goal_pct, fg3_pct AS three_point_pct, ft_pct AS free_throw_pct,
       reb AS rebounds, ast AS assists, stl AS steals, blk AS blocks, tov AS turnovers,
       pts AS points, plus_minus, loaded_at
FROM raw_player_stats WHERE batch_id = 52
