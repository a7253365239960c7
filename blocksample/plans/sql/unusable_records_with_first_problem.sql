-- Rows that cannot feed a classifier, with the first problem found.
WITH p AS (
  SELECT rec_id, batch_file,
         CASE WHEN label IS NULL THEN 'null_label'
              WHEN features IS NULL THEN 'null_vector'
              WHEN len(features) <> 28 THEN 'bad_width'
              WHEN list_count(features) < len(features) THEN 'null_element'
              WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan_element'
         END AS problem,
         CASE WHEN features IS NOT NULL THEN len(features) END::INT AS n_values
  FROM collision_records)
SELECT * FROM p WHERE problem IS NOT NULL
