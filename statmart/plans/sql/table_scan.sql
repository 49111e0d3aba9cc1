SELECT * FROM raw_teams
