-- Support of each candidate inside each of 10 random basket blocks (seed 42), with block sizes.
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
ids AS (SELECT id::INT AS block_id FROM range(10) t(id))
SELECT ids.block_id, cs.cand_id,
       (SELECT count(*) FROM b WHERE b.block_id = ids.block_id AND list_has_all(b.items, cs.items)) AS support,
       (SELECT count(*) FROM b WHERE b.block_id = ids.block_id) AS block_size
FROM ids, candidate_sets cs
