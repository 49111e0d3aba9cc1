SELECT team_id, coach_id, first_name, last_name FROM raw_coaches
WHERE coach_type = 'Head Coach'
QUALIFY row_number() OVER (PARTITION BY coach_id, team_id ORDER BY line_no) = 1
