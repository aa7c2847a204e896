-- Label lines cut at tabs: first field as written, second field or null, label 0/1 when it reads so.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM label_lines GROUP BY file_name, line_no
), fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS parts
  FROM lines WHERE NOT regexp_matches(value, '^\s*$')
), cut AS (
  SELECT file_name, line_no, parts[1] AS user_id,
         nullif(CASE WHEN len(parts) >= 2 THEN parts[2] END, '') AS label_text
  FROM fields
), typed AS (
  SELECT *, regexp_replace(label_text, '^\s+|\s+$', '', 'g') AS s FROM cut
), labelled AS (
  SELECT file_name, line_no, user_id, label_text,
         CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
               AND TRY_CAST(s AS DOUBLE) IN (0, 1)
              THEN CAST(TRY_CAST(s AS DOUBLE) AS INTEGER) END AS label
  FROM typed
)
SELECT file_name, line_no, (user_id <> '' AND label IS NOT NULL) AS ok, user_id, label_text, label
FROM labelled
