-- Table and per-batch row counts scaled up from one random block of K = 100.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT batch_file,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 100)::INT AS block_id
  FROM r),
picked AS (
  SELECT id::INT AS block_id FROM range(100) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 1),
blk AS (SELECT * FROM b WHERE block_id = (SELECT block_id FROM picked))
SELECT batch_file, count(*) AS seen, 100 * count(*) AS estimate FROM blk
GROUP BY GROUPING SETS ((batch_file), ())
