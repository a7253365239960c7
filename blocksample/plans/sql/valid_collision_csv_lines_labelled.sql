-- Valid label-first CSV lines as (src_file, line_no, label, features): one
-- trailing CR dropped, exactly 29 decimal cells, negative labels set to 0.0.
WITH c AS (
  SELECT src_file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS cells
  FROM collision_csv),
v AS (
  SELECT * FROM c
  WHERE len(cells) = 29
    AND len(list_filter(cells, lambda x: NOT regexp_matches(
          regexp_replace(x, '^\s+|\s+$', '', 'g'),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0),
n AS (
  SELECT src_file, line_no,
         list_transform(cells, lambda x: CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS nums
  FROM v)
SELECT src_file, line_no,
       CASE WHEN nums[1] < 0 THEN 0.0 ELSE nums[1] END AS label,
       nums[2:29] AS features
FROM n
