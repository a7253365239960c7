-- Records with their block for K = 7, seed 7.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records)
SELECT rec_id, batch_file, label, features,
       (('0x' || substr(md5(concat_ws(':', '7', 'block', rec_id,
            CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % 7)::INT AS block_id
FROM r
