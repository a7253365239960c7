-- Seeded ~90/10 split by rec_id (seed 42): test when the 60-bit split hash is below a tenth of its range.
SELECT rec_id,
       CASE WHEN (('0x' || substr(md5(concat_ws(':', '42', 'split', rec_id)), 1, 15))::BIGINT) < 115292150460684704
            THEN 'test' ELSE 'train' END AS side
FROM collision_records
