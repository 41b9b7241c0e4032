WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM estimate_rows)
SELECT YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4, CAST(row_number() OVER w AS INTEGER) AS version, batch_id, line_no, Data_Value, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(batch_id) OVER w IS NULL AS is_current
FROM l WINDOW w AS (PARTITION BY YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4 ORDER BY loaded_at, batch_id, line_no)
