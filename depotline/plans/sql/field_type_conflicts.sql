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
  SELECT p.dataset, j.key AS field,
    CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
      WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
  FROM parsed p, json_each(p.body) j WHERE p.well_formed AND j.type <> 'NULL'
), per AS (SELECT dataset, field, type, count(*)::BIGINT AS n FROM members GROUP BY ALL)
SELECT dataset, field, list(type ORDER BY type) AS types, list(n ORDER BY type) AS lines_per_type
FROM per GROUP BY dataset, field HAVING count(*) >= 2
