-- Histogram of feature 0 (elevation) truncated toward zero over valid terrain lines.
WITH c AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS cells
  FROM cover_lines),
v AS (
  SELECT CAST(regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS DOUBLE) AS f0 FROM c
  WHERE len(cells) = 55
    AND len(list_filter(cells, lambda x: NOT regexp_matches(
          regexp_replace(x, '^\s+|\s+$', '', 'g'),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0)
SELECT trunc(f0)::INT AS data, count(*) AS count FROM v GROUP BY 1
