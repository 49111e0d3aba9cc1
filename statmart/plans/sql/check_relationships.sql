SELECT source_file, line_no, team_id FROM raw_player_stats r
WHERE batch_id = 52 AND team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_teams t WHERE t.team_id = r.team_id)
