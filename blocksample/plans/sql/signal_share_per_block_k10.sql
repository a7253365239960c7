-- Signal share per block (K = 10, seed 42) and for the whole (block_id null).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT label,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r WHERE label IS NOT NULL),
per AS (
  SELECT ids.id::INT AS block_id, count(b.label) AS n_rows,
         count(*) FILTER (WHERE b.label = 1.0) AS n_signal
  FROM range(10) ids(id) LEFT JOIN b ON b.block_id = ids.id GROUP BY 1
  UNION ALL
  SELECT NULL, count(*), count(*) FILTER (WHERE label = 1.0) FROM b)
SELECT block_id, n_rows, n_signal,
       CASE WHEN n_rows > 0 THEN n_signal / n_rows END AS signal_share
FROM per
