-- Each upload with the earliest-arrived upload of identical content (all lines, in order).
WITH content AS (
  SELECT f.file_id, f.file_name, f.arrived_at, count(l.line_no) AS n_lines,
         coalesce(string_agg(CAST(l.line_no AS VARCHAR) || chr(1) || l.line, chr(2) ORDER BY l.line_no), '') AS body
  FROM upload_files f LEFT JOIN upload_lines l USING (file_id)
  GROUP BY f.file_id, f.file_name, f.arrived_at
), firsts AS (
  SELECT body, n_lines, arg_min(file_id, (arrived_at, file_id)) AS original_file_id
  FROM content GROUP BY body, n_lines
)
SELECT c.file_id, c.file_name, CAST(c.n_lines AS BIGINT) AS n_lines, f.original_file_id,
       c.file_id <> f.original_file_id AS is_reupload
FROM content c JOIN firsts f USING (body, n_lines)
