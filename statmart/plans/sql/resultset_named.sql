-- Rows of every result set named Coaches of every accepted roster payload.
WITH sets AS (
    SELECT payload_id, batch_id, team_id AS payload_team_id, CAST(j - 1 AS INTEGER) AS set_pos,
           json_extract(payload, '$.resultSets[' || (j - 1) || ']') AS rs
    FROM (SELECT *, unnest(generate_series(1, CAST(coalesce(json_array_length(payload, '$.resultSets'), 0) AS BIGINT))) AS j
          FROM roster_payloads WHERE json_valid(payload))
),
coach_sets AS (
    SELECT payload_id, batch_id, payload_team_id, set_pos,
           list_transform(CAST(json_extract(rs, '$.headers') AS VARCHAR[]), lambda h: upper(h)) AS headers,
           CAST(json_extract(rs, '$.rowSet') AS JSON[]) AS rows
    FROM sets
    WHERE json_extract_string(rs, '$.name') = 'Coaches'
),
rejected AS (SELECT DISTINCT payload_id FROM coach_sets WHERE len(list_filter(coalesce(rows, []), lambda x: json_array_length(x) < len(headers))) > 0),
staff AS (
    SELECT payload_id, batch_id, payload_team_id, set_pos, CAST(i - 1 AS INTEGER) AS row_pos,
       CASE WHEN TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6)) = floor(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) END AS team_id,
       CASE WHEN TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'COACH_ID') - 1) || ']') AS DECIMAL(38,6)) = floor(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'COACH_ID') - 1) || ']') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(json_extract_string(rows[i], '$[' || (list_position(headers, 'COACH_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) END AS coach_id,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'FIRST_NAME') - 1) || ']') AS first_name,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'LAST_NAME') - 1) || ']') AS last_name,
       json_extract_string(rows[i], '$[' || (list_position(headers, 'COACH_TYPE') - 1) || ']') AS coach_type
    FROM (SELECT *, unnest(generate_series(1, CAST(len(rows) AS BIGINT))) AS i FROM coach_sets)
    WHERE payload_id NOT IN (SELECT payload_id FROM rejected)
)
SELECT payload_id, batch_id, set_pos, row_pos, team_id, coach_id, first_name, last_name, coach_type FROM staff
