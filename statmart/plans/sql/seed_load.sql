SELECT * FROM team_names
