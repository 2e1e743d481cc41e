WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, landed_at, value FROM landed_lines
), classified AS (
  SELECT *, regexp_extract(file_path, '/landing/([^/]+)/', 1) AS dataset,
    regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS body,
    length(regexp_replace(value, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')) = 0 AS blank
  FROM lines
), parsed AS (
  SELECT *, coalesce(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',[ \t\n\r]*[}\]]'), false) AS well_formed
  FROM classified
), members AS (
  SELECT p.dataset, p.file_path, j.key AS field, j.type AS jtype,
    try_cast(regexp_extract(p.file_path, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
      regexp_extract(p.file_path, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
      regexp_extract(p.file_path, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS folder_date
  FROM parsed p, json_each(p.body) j WHERE p.well_formed
)
SELECT dataset, field, min(folder_date) AS first_seen, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE jtype = 'NULL')::BIGINT AS null_lines
FROM members GROUP BY dataset, field
