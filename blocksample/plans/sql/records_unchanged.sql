-- The records as they are (a rewrite into balanced files changes no row).
SELECT rec_id, batch_file, arrived_at, detected_at, label, features FROM collision_records
