-- Per block (K = 10, seed 42): how far the mean products of all pairs of
-- standardised columns (28 features and the label) stray from the whole table's.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT row_number() OVER () AS id, list_append(features, label) AS x,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r WHERE label IS NOT NULL AND len(features) = 28
    AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0),
v AS (SELECT id, block_id, g.i AS i, x[g.i] AS value FROM b, range(1, 30) g(i)),
s AS (SELECT i, avg(value) AS mean, stddev_pop(value) AS sd FROM v GROUP BY i HAVING min(value) < max(value)),
z AS (SELECT id, block_id, i, (value - mean) / sd AS value FROM v JOIN s USING (i)),
p AS (SELECT l.block_id, l.i, r.i AS j, l.value * r.value AS product FROM z l JOIN z r ON l.id = r.id AND l.i < r.i),
w AS (SELECT i, j, avg(product) AS mean, stddev_pop(product) AS sd FROM p GROUP BY ALL HAVING stddev_pop(product) > 1e-6),
t AS (SELECT block_id, count(*) AS n, sqrt(count(*)) * (avg(product) - any_value(mean)) / any_value(sd) AS t
      FROM p JOIN w USING (i, j) GROUP BY block_id, i, j)
SELECT block_id, max(n) AS n, sqrt(avg(t * t)) AS distance, max(abs(t)) AS worst, max(abs(t)) <= 6 AS within
FROM t GROUP BY block_id
