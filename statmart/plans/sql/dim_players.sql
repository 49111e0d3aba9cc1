WITH feed_sets AS (
    SELECT payload_id, batch_id,
           list_transform(CAST(json_extract(payload, '$.resultSets[0].headers') AS VARCHAR[]), lambda h: upper(h)) AS headers,
           CAST(json_extract(payload, '$.resultSets[0].rowSet') AS JSON[]) AS rows
    FROM stat_payloads
    WHERE json_valid(payload)
),
feed_ok AS (SELECT * FROM feed_sets WHERE len(list_filter(coalesce(rows, []), lambda x: json_array_length(x) < len(headers))) = 0),
feed AS (
    SELECT payload_id, batch_id, CAST(i - 1 AS INTEGER) AS row_pos,
       CASE WHEN TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'PLAYER_ID') - 1) || ']') AS DECIMAL(38,6)) = floor(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'PLAYER_ID') - 1) || ']') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'PLAYER_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) END AS player_id,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'PLAYER_NAME') - 1) || ']') AS player_name,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'NICKNAME') - 1) || ']') AS nickname,
       CASE WHEN TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6)) = floor(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) END AS team_id,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ABBREVIATION') - 1) || ']') AS team_abbreviation,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'AGE') - 1) || ']') AS DOUBLE) AS age,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'W_PCT') - 1) || ']') AS DECIMAL(6,3)) AS w_pct,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'MIN') - 1) || ']') AS DOUBLE) AS min,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'FG_PCT') - 1) || ']') AS DECIMAL(6,3)) AS fg_pct,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'FG3_PCT') - 1) || ']') AS DECIMAL(6,3)) AS fg3_pct,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'FT_PCT') - 1) || ']') AS DECIMAL(6,3)) AS ft_pct,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'REB') - 1) || ']') AS DECIMAL(12,3)) AS reb,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'AST') - 1) || ']') AS DECIMAL(12,3)) AS ast,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'STL') - 1) || ']') AS DECIMAL(12,3)) AS stl,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'BLK') - 1) || ']') AS DECIMAL(12,3)) AS blk,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TOV') - 1) || ']') AS DECIMAL(12,3)) AS tov,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'PTS') - 1) || ']') AS DECIMAL(12,3)) AS pts,
       TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'PLUS_MINUS') - 1) || ']') AS DECIMAL(12,3)) AS plus_minus
    FROM (SELECT *, unnest(generate_series(1, CAST(len(rows) AS BIGINT))) AS i FROM feed_ok)
)
SELECT batch_id, player_id, player_name, nickname, age FROM feed
QUALIFY row_number() OVER (PARTITION BY batch_id, player_id ORDER BY payload_id, row_pos) = 1
