-- Each basket line: valid when every cell (after dropping one trailing CR and
-- trailing empty cells) is a 32-bit integer; items distinct in first-appearance order.
WITH c AS (
  SELECT src_file, line_no, value,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), ',+$', ''), ',') AS cells
  FROM basket_lines),
t AS (
  SELECT src_file, line_no,
         regexp_replace(regexp_replace(value, '\r$', ''), '^\s+|\s+$', '', 'g') <> '' AS nonblank,
         list_transform(cells, lambda x: CASE
             WHEN regexp_matches(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS items
  FROM c),
v AS (
  SELECT src_file, line_no,
         nonblank AND list_count(items) = len(items) AS valid, items FROM t)
SELECT src_file, line_no, valid,
       CASE WHEN valid THEN list_filter(items, lambda x, i: list_position(items, x) = i) END AS items
FROM v
