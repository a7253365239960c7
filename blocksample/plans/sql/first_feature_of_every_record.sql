-- Element 0 of each record's feature vector (null when absent).
SELECT rec_id, features[1] AS value FROM collision_records
