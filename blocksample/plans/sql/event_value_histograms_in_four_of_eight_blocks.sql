-- Histograms of trunc(value) in 4 random blocks out of 8 (seed 42).
WITH e AS (
  SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ts NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST,
               value NULLS FIRST, props NULLS FIRST) AS occ
  FROM events),
b AS (
  SELECT value,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', event_id,
              CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 8)::INT AS block_id
  FROM e),
picked AS (
  SELECT id::INT AS block_id FROM range(8) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 4)
SELECT block_id, trunc(value)::INT AS data, count(*) AS count
FROM b JOIN picked USING (block_id)
GROUP BY 1, 2
