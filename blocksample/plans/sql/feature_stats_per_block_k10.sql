-- Count, mean, sample stddev, min, max per block (K = 10, seed 42) and
-- feature, plus the whole table (block_id null); full-width rows only,
-- null and NaN elements skipped.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT features,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r WHERE len(features) = 28),
v AS (
  SELECT block_id, (g.i - 1)::INT AS feature, features[g.i] AS value
  FROM b, range(1, 29) g(i)),
ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
stats AS (
  SELECT block_id, feature, count(value) AS n, avg(value) AS mean,
         CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev,
         min(value) AS min, max(value) AS max
  FROM ok GROUP BY GROUPING SETS ((block_id, feature), (feature))),
grid AS (SELECT b.id::INT AS block_id, f.id::INT AS feature FROM range(10) b(id), range(28) f(id))
SELECT g.block_id, g.feature, coalesce(s.n, 0) AS n, s.mean, s.stddev, s.min, s.max
FROM grid g LEFT JOIN stats s ON s.block_id = g.block_id AND s.feature = g.feature
UNION ALL
SELECT * FROM stats WHERE block_id IS NULL
