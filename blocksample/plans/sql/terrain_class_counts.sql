-- Valid terrain lines per class value and its share.
WITH c AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS cells
  FROM cover_lines),
v AS (
  SELECT CAST(regexp_replace(cells[55], '^\s+|\s+$', '', 'g') AS DOUBLE) AS label FROM c
  WHERE len(cells) = 55
    AND len(list_filter(cells, lambda x: NOT regexp_matches(
          regexp_replace(x, '^\s+|\s+$', '', 'g'),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0)
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM v GROUP BY label
