SELECT team_id, team_abbreviation, TIMESTAMP '2026-10-11 00:00:00' AS loaded_at FROM raw_teams
