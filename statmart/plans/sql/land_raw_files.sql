SELECT player_id, team_id, w_pct, min, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts,
       plus_minus, loaded_at
FROM raw_player_stats WHERE batch_id = 52
