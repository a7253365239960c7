-- Rows and distinct batches per block (K = 10, seed 42), empty blocks included.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT batch_file,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r),
agg AS (SELECT block_id, count(*) AS n_rows, count(DISTINCT batch_file) AS n_batches
        FROM b GROUP BY 1)
SELECT ids.id::INT AS block_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_batches, 0) AS n_batches
FROM range(10) ids(id) LEFT JOIN agg ON agg.block_id = ids.id
