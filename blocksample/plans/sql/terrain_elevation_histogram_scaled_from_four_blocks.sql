-- Whole-table elevation histogram estimated from 4 of 12 random blocks (counts x 12 / 4).
WITH c AS (
  SELECT src_file, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS cells
  FROM cover_lines),
v AS (
  SELECT CAST(regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS DOUBLE) AS f0,
         (('0x' || substr(md5(concat_ws(':', '42', 'block', src_file, line_no)), 1, 15))::BIGINT % 12)::INT AS block_id
  FROM c
  WHERE len(cells) = 55
    AND len(list_filter(cells, lambda x: NOT regexp_matches(
          regexp_replace(x, '^\s+|\s+$', '', 'g'),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0),
picked AS (
  SELECT id::INT AS block_id FROM range(12) t(id)
  ORDER BY md5(concat_ws(':', '42', 'pick', id)), id LIMIT 4)
SELECT trunc(f0)::INT AS data, count(*) AS seen, round(count(*) * 12 / 4)::BIGINT AS estimate
FROM v JOIN picked USING (block_id) GROUP BY 1
