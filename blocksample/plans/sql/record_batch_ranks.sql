-- Every record row with the 0-based rank of its batch file by path.
SELECT rec_id, batch_file,
       (dense_rank() OVER (ORDER BY batch_file) - 1)::INT AS batch_id
FROM collision_records
