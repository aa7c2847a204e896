-- Raw label text read as a decimal number and truncated toward zero; bad text gives null.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM label_lines GROUP BY file_name, line_no
), fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS parts
  FROM lines WHERE NOT regexp_matches(value, '^\s*$')
), cut AS (
  SELECT file_name, line_no, parts[1] AS user_id,
         nullif(CASE WHEN len(parts) >= 2 THEN parts[2] END, '') AS label_text
  FROM fields
)
SELECT file_name, line_no, user_id, label_text,
       CASE WHEN regexp_matches(regexp_replace(label_text, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(label_text, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
       END AS label_int
FROM cut
