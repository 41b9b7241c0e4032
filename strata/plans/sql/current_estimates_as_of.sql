WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM estimate_rows WHERE loaded_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4 ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) AS rn FROM l)
SELECT YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4, batch_id, line_no, loaded_at, Data_Value FROM r WHERE rn = 1
