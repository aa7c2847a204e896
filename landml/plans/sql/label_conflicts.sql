-- Users with both a 0 and a 1 among their valid label lines, with the currently winning label.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM label_lines GROUP BY file_name, line_no
), fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS parts
  FROM lines WHERE NOT regexp_matches(value, '^\s*$')
), cut AS (
  SELECT file_name, line_no, parts[1] AS user_id,
         regexp_replace(nullif(CASE WHEN len(parts) >= 2 THEN parts[2] END, ''), '^\s+|\s+$', '', 'g') AS s,
         CAST(try_strptime(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '%Y-%m-%d') AS DATE)
           AS file_date
  FROM fields
), valid AS (
  SELECT *, CAST(TRY_CAST(s AS DOUBLE) AS INTEGER) AS label FROM cut
  WHERE user_id <> ''
    AND regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND TRY_CAST(s AS DOUBLE) IN (0, 1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn
  FROM valid
)
SELECT user_id,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_one,
       max(CASE WHEN rn = 1 THEN label END) AS current_label,
       max(file_date) AS last_file_date
FROM ranked GROUP BY user_id
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
