SELECT * FROM landed_csv_lines
WHERE starts_with(file_path, 'landing/player_stats/batch=0054/')
  AND regexp_full_match(substr(file_path, length('landing/player_stats/batch=0054/') + 1), '[^/]*[.]csv')
