-- Per block (K = 10, seed 42): KS gaps of all 28 features from the whole
-- table, their maximum and mean, and how many lie within the DKW bound.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT features,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
  FROM r WHERE len(features) = 28),
v AS (SELECT block_id, (g.i - 1)::INT AS feature, features[g.i] AS value FROM b, range(1, 29) g(i)),
c AS (SELECT feature, value, block_id, count(*) AS c FROM v
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
w AS (SELECT feature, value, block_id, c,
             sum(c) OVER (PARTITION BY feature, block_id ORDER BY value) AS cum_group,
             sum(c) OVER (PARTITION BY feature ORDER BY value) AS cum_all,
             sum(c) OVER (PARTITION BY feature, value) AS at_all
      FROM c),
s AS (SELECT feature, block_id, sum(c) AS n FROM c GROUP BY ALL),
t AS (SELECT feature, sum(c) AS nn FROM c GROUP BY ALL),
g AS (SELECT w.feature, w.block_id, s.n,
             max(greatest(abs(cum_group / s.n - cum_all / t.nn),
                          abs((cum_group - c) / s.n - (cum_all - at_all) / t.nn))) AS gap
      FROM w JOIN s USING (feature, block_id) JOIN t USING (feature) GROUP BY ALL)
SELECT block_id, count(*)::INT AS n_features, max(gap) AS max_gap, avg(gap) AS mean_gap,
       (count(*) FILTER (WHERE gap <= sqrt(ln(2 / 0.001) / (2 * n))))::INT AS n_within
FROM g GROUP BY block_id
