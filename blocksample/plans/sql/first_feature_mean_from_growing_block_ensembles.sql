-- Mean of feature 0 from the average of the first m random blocks of 100
-- (m = 1..10, seeds 42), with the between-block standard error and the whole mean.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
b AS (
  SELECT CASE WHEN len(features) = 28 AND NOT isnan(features[1]) THEN features[1] END AS v,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 100)::INT AS block_id
  FROM r),
per AS (SELECT block_id, avg(v) AS mean FROM b GROUP BY 1),
ordered AS (
  SELECT row_number() OVER (ORDER BY md5(concat_ws(':', '42', 'pick', id)), id)::INT AS m, id::INT AS block_id
  FROM range(100) t(id)),
steps AS (SELECT m, mean FROM ordered LEFT JOIN per USING (block_id) WHERE m <= 10)
SELECT m,
       avg(mean) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS estimate,
       stddev_samp(mean) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sqrt(m) AS std_error,
       (SELECT avg(v) FROM b) AS whole_mean
FROM steps
