-- One row per landed batch file: rank, arrival, counts, event-time range, late rows.
SELECT batch_file,
       (rank() OVER (ORDER BY batch_file) - 1)::INT AS batch_id,
       min(arrived_at) AS arrived_at,
       count(*) AS n_rows,
       count(DISTINCT rec_id) AS n_records,
       count(*) - count(DISTINCT rec_id) AS n_copies,
       min(detected_at) AS min_detected,
       max(detected_at) AS max_detected,
       count(*) FILTER (WHERE detected_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE detected_at < arrived_at - INTERVAL 24 HOURS) AS n_late
FROM collision_records
GROUP BY batch_file
