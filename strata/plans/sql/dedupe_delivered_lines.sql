SELECT DISTINCT ON (batch_id, line_no) *
FROM estimate_rows
