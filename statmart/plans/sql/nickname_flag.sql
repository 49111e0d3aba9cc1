SELECT player_id, player_name, nickname,
       CASE WHEN nickname IS NULL OR trim(nickname, ' ') = '' THEN ' No Nickname' ELSE ' Has Nickname' END
           AS nickname_flag,
       TIMESTAMP '2026-10-11 00:00:00' AS queried_at
FROM raw_players
