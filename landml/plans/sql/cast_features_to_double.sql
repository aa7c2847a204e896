-- feature texts of keyed lines with a user_id read as doubles; NaN kept, other text null.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM keyed_lines GROUP BY file_name, line_no
), nb AS (
  SELECT * FROM lines WHERE NOT regexp_matches(value, '^\s*$')
), rest AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(value, 'user_id=') > 0 THEN substr(value, strpos(value, 'user_id=') + 8) END AS r_user,
         CASE WHEN strpos(value, 'feature_9=') > 0 THEN substr(value, strpos(value, 'feature_9=') + 10) END AS r_f9,
         CASE WHEN strpos(value, 'feature_10=') > 0 THEN substr(value, strpos(value, 'feature_10=') + 11) END AS r_f10
  FROM nb
), parsed AS (
  SELECT file_name, line_no,
    nullif(regexp_replace(regexp_extract(r_user, '(?s)^(.*?)(user_id=|feature_9=|feature_10=|$)', 1), '^\s+|\s+$', '', 'g'), '') AS user_id,
    nullif(regexp_replace(regexp_extract(r_f9, '(?s)^(.*?)(user_id=|feature_9=|feature_10=|$)', 1), '^\s+|\s+$', '', 'g'), '') AS feature_9,
    nullif(regexp_replace(regexp_extract(r_f10, '(?s)^(.*?)(user_id=|feature_9=|feature_10=|$)', 1), '^\s+|\s+$', '', 'g'), '') AS feature_10
  FROM rest
)
SELECT file_name, line_no, user_id, CASE WHEN regexp_matches(feature_9, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(feature_9 AS DOUBLE) WHEN lower(feature_9) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS feature_9, CASE WHEN regexp_matches(feature_10, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(feature_10 AS DOUBLE) WHEN lower(feature_10) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS feature_10 FROM parsed WHERE user_id IS NOT NULL
