-- Valid terrain lines as (src_file, line_no, label, features): one trailing
-- CR and trailing empty cells dropped, exactly 55 decimal cells, class last.
WITH c AS (
  SELECT src_file, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS cells
  FROM cover_lines),
v AS (
  SELECT * FROM c
  WHERE len(cells) = 55
    AND len(list_filter(cells, lambda x: NOT regexp_matches(
          regexp_replace(x, '^\s+|\s+$', '', 'g'),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0)
SELECT src_file, line_no,
       CAST(regexp_replace(cells[55], '^\s+|\s+$', '', 'g') AS DOUBLE) AS label,
       list_transform(cells[1:54], lambda x: CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS features
FROM v
