-- Baskets (valid lines as item sets) containing every item of each candidate.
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
tx AS (
  SELECT src_file, line_no, list_distinct(items) AS items FROM t
  WHERE nonblank AND list_count(items) = len(items))
SELECT cand_id, '{' || array_to_string(items, ',') || '}' AS itemset,
       (SELECT count(*) FROM tx WHERE list_has_all(tx.items, cs.items)) AS support
FROM candidate_sets cs
