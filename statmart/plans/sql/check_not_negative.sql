SELECT count(*) AS num_of_invalid_records FROM raw_player_stats
WHERE batch_id = 52
  AND (coalesce(pts < 0, false) OR coalesce(reb < 0, false) OR coalesce(ast < 0, false)
       OR coalesce(stl < 0, false) OR coalesce(blk < 0, false) OR coalesce(tov < 0, false))
