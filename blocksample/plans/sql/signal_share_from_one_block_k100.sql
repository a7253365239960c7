-- Signal share estimated from one random block of K = 100 (seeds 42).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT label,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 100)::INT AS block_id
  FROM r),
picked AS (
  SELECT id::INT AS block_id FROM range(100) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 1)
SELECT (SELECT block_id FROM picked) AS block_id, count(*) AS n,
       avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS estimate,
       CASE WHEN count(*) > 0 THEN sqrt(ln(2 / 0.001) / (2 * count(*))) END AS half_width
FROM b WHERE label IS NOT NULL AND block_id = (SELECT block_id FROM picked)
