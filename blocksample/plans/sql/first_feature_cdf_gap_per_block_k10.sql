-- Largest gap between each block's CDF of feature 0 and the whole's (K = 10, seed 42).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT features[1] AS value,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r),
v AS (SELECT * FROM b WHERE value IS NOT NULL AND NOT isnan(value)),
xs AS (SELECT DISTINCT value AS x FROM v),
whole AS (SELECT x, (SELECT count(*) FROM v WHERE value <= x) / (SELECT count(*) FROM v) AS fw FROM xs),
sizes AS (SELECT block_id, count(*) AS n FROM v GROUP BY 1),
grid AS (
  SELECT s.block_id, s.n, w.x, w.fw,
         (SELECT count(*) FROM v WHERE v.block_id = s.block_id AND v.value <= w.x) / s.n AS fb
  FROM sizes s, whole w)
SELECT block_id, n, max(abs(fb - fw)) AS gap,
       sqrt(ln(2 / 0.001) / (2 * n)) AS bound,
       max(abs(fb - fw)) <= sqrt(ln(2 / 0.001) / (2 * n)) AS within
FROM grid GROUP BY block_id, n
