WITH stats AS (
    SELECT 'stats' AS source, payload_id, batch_id, payload,
           CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.resultSets') = 'ARRAY', false)
                ELSE false END AS valid
    FROM stat_payloads
),
stats_counts AS (
    SELECT *,
           coalesce(json_array_length(payload, '$.resultSets[0].rowSet'), 0) AS n_rows,
           len(list_filter(coalesce(CAST(json_extract(payload, '$.resultSets[0].rowSet') AS JSON[]), []),
               lambda x: json_array_length(x) < coalesce(json_array_length(payload, '$.resultSets[0].headers'), 0))) AS n_short
    FROM stats WHERE valid
    UNION ALL
    SELECT *, NULL AS n_rows, NULL AS n_short FROM stats WHERE NOT valid
),
roster AS (
    SELECT 'roster' AS source, payload_id, batch_id, payload,
           CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.resultSets') = 'ARRAY', false)
                ELSE false END AS valid
    FROM roster_payloads
),
roster_sets AS (
    SELECT r.payload_id, json_extract(r.payload, '$.resultSets[' || (j - 1) || ']') AS rs
    FROM (SELECT *, unnest(generate_series(1, CAST(coalesce(json_array_length(payload, '$.resultSets'), 0) AS BIGINT))) AS j
          FROM roster WHERE valid) r
),
roster_totals AS (
    SELECT payload_id,
           sum(coalesce(json_array_length(rs, '$.rowSet'), 0)) AS n_rows,
           sum(len(list_filter(coalesce(CAST(json_extract(rs, '$.rowSet') AS JSON[]), []),
               lambda x: json_array_length(x) < coalesce(json_array_length(rs, '$.headers'), 0)))) AS n_short
    FROM roster_sets WHERE json_extract_string(rs, '$.name') = 'Coaches'
    GROUP BY payload_id
),
roster_counts AS (
    SELECT roster.*, coalesce(t.n_rows, 0) AS n_rows, coalesce(t.n_short, 0) AS n_short
    FROM roster LEFT JOIN roster_totals t USING (payload_id)
),
all_payloads AS (
    SELECT source, payload_id, batch_id, payload, valid, n_rows, n_short FROM stats_counts
    UNION ALL
    SELECT source, payload_id, batch_id, payload, valid, n_rows, n_short FROM roster_counts
)
SELECT source, payload_id, batch_id, valid,
       CASE WHEN valid THEN CAST(n_rows AS BIGINT) END AS data_rows,
       CASE WHEN valid THEN CAST(n_short AS BIGINT) END AS short_rows,
       CASE WHEN min(payload_id) OVER (PARTITION BY source, batch_id, payload) < payload_id
            THEN min(payload_id) OVER (PARTITION BY source, batch_id, payload) END AS duplicate_of
FROM all_payloads
