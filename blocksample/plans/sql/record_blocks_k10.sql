-- Block of every record row for K = 10, seed 42; copies numbered per rec_id.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records)
SELECT rec_id,
       (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
            CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 10)::INT AS block_id
FROM r
