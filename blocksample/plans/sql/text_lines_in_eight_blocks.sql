-- Every text line with its block for K = 8, seed 42, keyed by (src_file, line_no).
SELECT src_file, line_no, value,
       (('0x' || substr(md5(concat_ws(':', '42', 'block', src_file, line_no)), 1, 15))::BIGINT % 8)::INT AS block_id
FROM text_lines
