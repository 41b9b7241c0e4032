WITH k AS (SELECT chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS ws),
l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM estimate_rows),
h AS (SELECT YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4, batch_id AS new_batch_id, line_no AS new_line_no, lag(batch_id) OVER w AS old_batch_id,
             lag(Data_Value) OVER w AS old_value, Data_Value AS new_value, loaded_at AS changed_at, row_number() OVER w AS version
      FROM l WINDOW w AS (PARTITION BY YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4 ORDER BY loaded_at, batch_id, line_no))
SELECT YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4, new_batch_id, new_line_no, old_batch_id, old_value, new_value, changed_at,
       (CASE WHEN regexp_full_match(regexp_replace(new_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(new_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(new_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(new_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(new_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END) - (CASE WHEN regexp_full_match(regexp_replace(old_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(old_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(old_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(old_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(old_value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END) AS delta
FROM h, k WHERE version > 1 AND old_value IS DISTINCT FROM new_value
