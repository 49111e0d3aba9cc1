-- Batch 53 of the coach files; the load is refused as a whole if any line is bad.
WITH coaches_fields AS (
        SELECT file_path, line_no, line, raw,
               CASE WHEN raw[1] = '' THEN NULL WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(raw[1][2:-2], '""', '"') ELSE raw[1] END AS f1,
               CASE WHEN raw[2] = '' THEN NULL WHEN length(raw[2]) >= 2 AND starts_with(raw[2], '"') AND ends_with(raw[2], '"') THEN replace(raw[2][2:-2], '""', '"') ELSE raw[2] END AS f2,
               CASE WHEN raw[3] = '' THEN NULL WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(raw[3][2:-2], '""', '"') ELSE raw[3] END AS f3,
               CASE WHEN raw[4] = '' THEN NULL WHEN length(raw[4]) >= 2 AND starts_with(raw[4], '"') AND ends_with(raw[4], '"') THEN replace(raw[4][2:-2], '""', '"') ELSE raw[4] END AS f4
        FROM (SELECT *, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
              FROM landed_csv_lines
              WHERE starts_with(file_path, 'landing/coaches/') AND line_no > 1 AND line <> '')
    ),
    coaches_checked AS (
        SELECT *,
               CASE WHEN len(raw) <> 4 OR array_to_string(raw, ',') <> line THEN 'width'
                    WHEN (f1 IS NOT NULL AND NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL)) OR (f2 IS NOT NULL AND NOT (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL)) OR (f3 IS NOT NULL AND NOT true) OR (f4 IS NOT NULL AND NOT true) THEN 'type' END AS reason
        FROM coaches_fields
    )
SELECT file_path, line_no, CAST(f1 AS BIGINT) AS team_id,
       CAST(f2 AS BIGINT) AS coach_id,
       f3 AS first_name,
       f4 AS last_name
FROM coaches_checked
WHERE starts_with(file_path, 'landing/coaches/batch=0053/')
  AND NOT EXISTS (SELECT 1 FROM coaches_checked WHERE starts_with(file_path, 'landing/coaches/batch=0053/')
                  AND reason IS NOT NULL)
