WITH lines AS (SELECT DISTINCT file_path, line_no, value FROM landed_lines),
files AS (
  SELECT file_path, string_agg(line_no::VARCHAR || ':' || length(value)::VARCHAR || ':' || value, chr(1)
    ORDER BY line_no, value) AS content
  FROM lines GROUP BY file_path
), groups AS (
  SELECT content, min(file_path) AS original, count(*)::BIGINT AS copies FROM files GROUP BY content HAVING count(*) > 1
)
SELECT f.file_path, g.original, g.copies FROM files f JOIN groups g USING (content)
