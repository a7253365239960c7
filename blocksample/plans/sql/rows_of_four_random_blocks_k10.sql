-- All rows of 4 blocks out of K = 10 (block seed 42, pick seed 42).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT rec_id, batch_file, arrived_at, detected_at, label, features,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r),
picked AS (
  SELECT id::INT AS block_id FROM range(10) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 4)
SELECT b.* FROM b JOIN picked USING (block_id)
