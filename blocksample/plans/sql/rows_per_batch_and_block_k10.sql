-- Rows per batch and block (K = 10, seed 42), zeros included, with shares.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT (dense_rank() OVER (ORDER BY batch_file) - 1)::INT AS batch_id,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r),
grid AS (SELECT DISTINCT batch_id, ids.id::INT AS block_id FROM b, range(10) ids(id)),
c AS (SELECT batch_id, block_id, count(*) AS n FROM b GROUP BY 1, 2)
SELECT g.batch_id, g.block_id, coalesce(c.n, 0) AS n_rows,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.batch_id) AS share
FROM grid g LEFT JOIN c USING (batch_id, block_id)
