-- Players on each team's roster and in the statistics feed of the same batch.
WITH feed_sets AS (
    SELECT payload_id, batch_id,
           list_transform(CAST(json_extract(payload, '$.resultSets[0].headers') AS VARCHAR[]), lambda h: upper(h)) AS headers,
           CAST(json_extract(payload, '$.resultSets[0].rowSet') AS JSON[]) AS rows
    FROM stat_payloads WHERE json_valid(payload)
),
feed AS (
    SELECT DISTINCT batch_id,
           CAST(TRY_CAST(json_extract_string(r, '$[' || (list_position(headers, 'TEAM_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) AS team_id,
           CAST(TRY_CAST(json_extract_string(r, '$[' || (list_position(headers, 'PLAYER_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) AS player_id
    FROM (SELECT *, unnest(rows) AS r FROM feed_sets
          WHERE len(list_filter(coalesce(rows, []), lambda x: json_array_length(x) < len(headers))) = 0)
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
),
roster_sets AS (
    SELECT payload_id, batch_id, team_id,
           list_transform(CAST(json_extract(rs, '$.headers') AS VARCHAR[]), lambda h: upper(h)) AS headers,
           CAST(json_extract(rs, '$.rowSet') AS JSON[]) AS rows
    FROM (SELECT payload_id, batch_id, team_id, unnest(CAST(json_extract(payload, '$.resultSets') AS JSON[])) AS rs
          FROM roster_payloads WHERE json_valid(payload))
    WHERE json_extract_string(rs, '$.name') = 'TeamRoster'
),
accepted AS (
    SELECT payload_id, batch_id, team_id FROM roster_payloads
    WHERE json_valid(payload) AND payload_id NOT IN (
        SELECT payload_id FROM roster_sets
        WHERE len(list_filter(coalesce(rows, []), lambda x: json_array_length(x) < len(headers))) > 0)
),
roster AS (
    SELECT DISTINCT batch_id, team_id,
           CAST(TRY_CAST(json_extract_string(r, '$[' || (list_position(headers, 'PLAYER_ID') - 1) || ']') AS DECIMAL(38,6)) AS BIGINT) AS player_id
    FROM (SELECT *, unnest(rows) AS r FROM roster_sets WHERE payload_id IN (SELECT payload_id FROM accepted))
    WHERE player_id IS NOT NULL
),
teams AS (SELECT batch_id, team_id FROM roster_payloads UNION SELECT batch_id, team_id FROM feed)
SELECT batch_id, team_id,
       CASE WHEN ok THEN (SELECT count(*) FROM roster r WHERE r.batch_id = t.batch_id AND r.team_id = t.team_id) END AS roster_players,
       (SELECT count(*) FROM feed f WHERE f.batch_id = t.batch_id AND f.team_id = t.team_id) AS feed_players,
       CASE WHEN ok THEN (SELECT count(*) FROM (SELECT * FROM roster EXCEPT SELECT * FROM feed) r
                          WHERE r.batch_id = t.batch_id AND r.team_id = t.team_id) END AS missing,
       CASE WHEN ok THEN (SELECT count(*) FROM (SELECT * FROM feed EXCEPT SELECT * FROM roster) r
                          WHERE r.batch_id = t.batch_id AND r.team_id = t.team_id) END AS unlisted
FROM (SELECT *, (batch_id, team_id) IN (SELECT (batch_id, team_id) FROM accepted) AS ok FROM teams) t
