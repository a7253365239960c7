-- Each feature's mean from one random block of K = 100, with a 99.9% half-width.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT features,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 100)::INT AS block_id
  FROM r WHERE len(features) = 28),
picked AS (
  SELECT id::INT AS block_id FROM range(100) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 1),
v AS (
  SELECT (g.i - 1)::INT AS feature, features[g.i] AS value
  FROM b, range(1, 29) g(i) WHERE block_id = (SELECT block_id FROM picked)),
ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value))
SELECT feature, count(*) AS n, avg(value) AS estimate,
       3.29 * stddev_samp(value) / sqrt(count(*)) AS half_width
FROM ok GROUP BY feature
