SELECT * FROM raw_coaches WHERE coach_type = 'Head Coach'
