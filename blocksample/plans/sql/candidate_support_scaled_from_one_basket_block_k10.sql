-- Candidate support in one random block of 10 (seeds 42), scaled by 10.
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
  WHERE nonblank AND list_count(items) = len(items)),
b AS (
  SELECT items, (('0x' || substr(md5(concat_ws(':', '42', 'block', src_file, line_no)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM tx),
picked AS (
  SELECT id::INT AS block_id FROM range(10) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 1),
blk AS (SELECT items FROM b WHERE block_id = (SELECT block_id FROM picked))
SELECT cand_id, (SELECT count(*) FROM blk WHERE list_has_all(blk.items, cs.items)) AS seen,
       10 * (SELECT count(*) FROM blk WHERE list_has_all(blk.items, cs.items)) AS estimate
FROM candidate_sets cs
