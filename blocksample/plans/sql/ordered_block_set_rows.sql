-- Rows of the ordered block set: K = number of batches (seed 42), batch_id by path.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rec_id) AS occ FROM collision_records),
k AS (SELECT count(DISTINCT batch_file) AS k FROM collision_records)
SELECT rec_id, batch_file, arrived_at, detected_at, label, features,
       (dense_rank() OVER (ORDER BY batch_file) - 1)::INT AS batch_id,
       (('0x' || substr(md5(concat_ws(':', '42', 'block', rec_id,
            CASE WHEN occ > 1 THEN occ END)), 1, 15))::BIGINT % (SELECT k FROM k))::INT AS block_id
FROM r
